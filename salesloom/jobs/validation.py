"""Data quality checks that run on extracted tables before they are loaded."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.sql_text import identifier
from salesloom.jobs.steps import step
from salesloom.operators import quality
from salesloom.scratch import materialize

log = logging.getLogger(__name__)

KEY_COLUMN_COUNT = 5


class ValidationError(RuntimeError):
    """Raised when tables fail validation and must not be loaded."""


@step("Validation")
def validate(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Check for empty tables, nulls, duplicates and negative totals; log and return the findings.

    Findings of any severity are returned. Pass them to `raise_on_errors` to abort a load.
    """
    return _combine_and_log_findings(frames).drop("row_count")


@step("Validation")
def validate_columns(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Like `validate`, but return one row per column with its position, data type and counts."""
    return quality.pivot_findings_by_column(_combine_and_log_findings(frames), frames)


@step("Key column check")
def warn_of_gaps(frames: Mapping[str, DataFrame]) -> None:
    """Log row counts and warn of nulls in the leading columns. A quick check for routine loads."""
    key_column_dfs = {
        name: df.select(*map(identifier, df.columns[:KEY_COLUMN_COUNT]))
        for name, df in frames.items()
    }
    _log_findings(quality.check_completeness(key_column_dfs))


def raise_on_errors(findings_df: DataFrame) -> None:
    """Raise `ValidationError` if any finding is an error. Warnings do not block the load."""
    if errors := findings_df.filter(F.col("severity") == "error").collect():
        failed_checks = sorted(
            f"{error.table_name} ({error.check_name})" for error in errors
        )
        raise ValidationError(f"Validation failed for {', '.join(failed_checks)}")


def _combine_and_log_findings(frames: Mapping[str, DataFrame]) -> DataFrame:
    findings_df = materialize(quality.validate_sources(frames))
    _log_findings(findings_df)
    return findings_df


def _log_findings(findings_df: DataFrame) -> None:
    """Log row counts and violations. Collecting is safe: each column has only a few findings."""
    for finding in findings_df.collect():
        if finding.check_name == "empty":
            log.info("%s has %d rows", finding.table_name, finding.row_count)
        if finding.violations:
            log.warning(
                "%s.%s: %s (%d)",
                finding.table_name,
                finding.column_name,
                finding.check_name,
                finding.violations,
            )
