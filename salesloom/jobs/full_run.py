"""End-to-end pipeline: snapshot, ETL and reports in one run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.jobs.etl import CATEGORY_TABLE, PRODUCT_TABLE, YEAR_TABLE, run_etl
from salesloom.jobs.extract import snapshot
from salesloom.jobs.reports import run_reports
from salesloom.jobs.steps import step
from salesloom.settings import Settings

_RECORD_COUNT_TABLES = {
    "year_rows": YEAR_TABLE,
    "product_rows": PRODUCT_TABLE,
    "category_rows": CATEGORY_TABLE,
}


@step("Full run")
def run_all(
    spark: SparkSession, settings: Settings, run_time: datetime | None = None
) -> DataFrame:
    """Copy the sources to the raw zone, publish the analytics tables and write the reports.

    Any failed step aborts the run. Returns one row with the summary metrics and the record count
    of each exported CSV report.
    """
    run_time = run_time or datetime.now()
    run_etl(spark, settings, tables=snapshot(spark, settings))
    reports = run_reports(spark, settings.lake, run_time)
    return reports.figures.withColumns(
        {
            column: reports.exports[table, "csv"].agg(F.count("*")).scalar()
            for column, table in _RECORD_COUNT_TABLES.items()
        }
    )
