"""Incremental and full loads of the order store.

Extracts capture only inserts and updates. An order deleted in the source remains in the store
until the next snapshot or `reload_in_full`.
"""

import hashlib
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.periods import timestamp_ntz_literal
from salesloom.jobs.steps import step
from salesloom.operators import versions
from salesloom.schemas import TIME
from salesloom.sources.files import FilePath
from salesloom.sources.lake import Lake, checksum_aggregates
from salesloom.sources.order_store import (
    ORDER_STORE,
    OrderStore,
    StagedMerge,
    compute_snapshot_id,
)
from salesloom.sources.tables import ParquetFolder, SalesTables, conform_to_schema
from salesloom.sources.versioned import TableVersion

log = logging.getLogger(__name__)

RELOAD_DIFF_TABLE = "order_reload_differences"


def open_store(
    spark: SparkSession,
    lake: Lake,
    snapshot_df: DataFrame,
    snapshot_id: str | None = None,
) -> OrderStore:
    """Open the order store, reinitializing it from `snapshot_df` unless already based on it.

    `snapshot_id` identifies the snapshot and is derived from its input files by default, so pass
    it explicitly if `snapshot_df` is only a subset of their data. Applied extracts stay marked as
    applied, because a later full load includes them.
    """
    store = OrderStore(spark, lake.raw.path(ORDER_STORE))
    snapshot_id = snapshot_id or compute_snapshot_id(snapshot_df)
    if not store.grew_from(snapshot_df, snapshot_id):
        store.load_in_full(snapshot_df, snapshot=snapshot_id)
    return store


def open_snapshot_store(spark: SparkSession, lake: Lake) -> OrderStore:
    """Open the order store based on the orders snapshot in the raw zone."""
    snapshot_df = ParquetFolder(lake.raw.root).read_snapshot(spark, "order_header")
    return open_store(spark, lake, conform_to_schema(snapshot_df, "order_header"))


def read_current_tables(spark: SparkSession, lake: Lake) -> SalesTables:
    """Read the raw zone tables, with all loads since the snapshot applied to the orders."""
    return SalesTables.in_folder(spark, lake.raw.root)


@step("Full reload")
def reload_in_full(store: OrderStore, orders: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the stored orders, then return the published `versions.diff_snapshots` result.

    `orders` is read once. The store is committed last, so a failed run leaves it unchanged.
    """
    staged = store.stage_full_load(orders)
    old_df = store.read(staged.after)
    new_df = store.read_staged(staged)
    diff_df = versions.diff_snapshots(
        old_df.drop("extracted_at"), new_df.drop("extracted_at")
    )
    published_df = lake.processed.publish_verified(diff_df, RELOAD_DIFF_TABLE)
    store.commit_merge(staged)
    return published_df


@step("Incremental load")
def load_modified(store: OrderStore, extracts: DataFrame, last_load: datetime) -> int:
    """Upsert the rows modified strictly after `last_load`, and return the table's row count.

    Late-arriving updates with an earlier timestamp are missed; `load_extracts` handles them.
    """
    row_count = store.merge(versions.filter_modified_after(extracts, last_load)).notes[
        "rows"
    ]
    log.info("The order table has %d rows after the merge", row_count)
    return row_count


@step("Extract load")
def load_extracts(
    store: OrderStore, extracts: DataFrame, run_id: str, before: datetime | None = None
) -> TableVersion:
    """Upsert all pending extracts, optionally only those extracted earlier than `before`.

    Extracts may arrive out of order and in partial batches. Progress is committed atomically with
    the rows, so an interrupted run restarts from scratch and a completed `run_id` is skipped.
    """
    if committed_version := _find_committed_version(store, run_id):
        log.info("Run %s has already finished", run_id)
        return committed_version
    version = store.commit_merge(stage_extracts(store, extracts, run_id, before))
    log.info(
        "Run %(run_id)s inserted %(inserted)d orders and updated %(updated)d",
        version.notes,
    )
    return version


def stage_extracts(
    store: OrderStore, extracts: DataFrame, run_id: str, before: datetime | None = None
) -> StagedMerge:
    """Stage the merge for `load_extracts` without committing it.

    The store's metadata records a row count and checksum of the applied rows per extract date. Any
    date whose values differ is merged in full, which is safe because the merge is idempotent.
    """
    if before:
        extracts = extracts.filter(
            F.col("extracted_at") < timestamp_ntz_literal(before)
        )
    extract_date = F.coalesce(
        F.to_date("extracted_at").cast("string"), F.lit("undated")
    )
    checksum_aggs = checksum_aggregates(
        extracts.select(versions.KEY, *versions.VERSION_COLUMNS)
    )
    checksums = dict(
        extracts.groupBy(extract_date).agg(F.concat_ws(":", *checksum_aggs)).collect()
    )
    applied_checksums = store.require_latest().notes.get("applied_extracts", {})
    pending_dates = [
        date
        for date, checksum in checksums.items()
        if applied_checksums.get(date) != checksum
    ]

    # Filter on the raw column so that predicate pushdown can skip files from earlier dates.
    lower_bound = F.lit(min(pending_dates, default=None)).try_cast(TIME)
    pushdown_filter = F.isnull("extracted_at") | (F.col("extracted_at") >= lower_bound)
    pending_df = extracts.filter(pushdown_filter & extract_date.isin(pending_dates))
    staged = store.stage_merge(
        pending_df, run_id=run_id, applied_extracts=applied_checksums | checksums
    )
    get_run_marker_path(store, run_id, "version").write_text(
        str(staged.after.number + 1)
    )
    return staged


def get_run_marker_path(store: OrderStore, run_id: str, marker_type: str) -> FilePath:
    """Return the path of a run's marker file, which allows a direct lookup by run ID."""
    run_hash = hashlib.sha256(run_id.encode()).hexdigest()
    return FilePath(store.spark, f"{store.path}/_runs/{run_hash}.{marker_type}")


def describe_version(store: OrderStore, version: TableVersion) -> DataFrame:
    """Return a one-row summary of a load's inserts and updates and of the resulting table."""
    return store.read(version).agg(
        F.count("*").alias("order_count"),
        F.lit(version.notes["inserted"]).cast("long").alias("inserted"),
        F.lit(version.notes["updated"]).cast("long").alias("updated"),
        F.sum("total_due").alias("total_revenue"),
        F.max("modified_date").alias("latest_modified"),
    )


def _find_committed_version(store: OrderStore, run_id: str) -> TableVersion | None:
    """Return the version committed by `run_id`, or None.

    A run writes its target version to a marker before committing, so it has only completed if that
    version exists and carries its run ID.
    """
    marker = get_run_marker_path(store, run_id, "version")
    target_version = marker.read_text() if marker.exists() else ""
    version = store.version(int(target_version)) if target_version else None
    return version if version and version.notes.get("run_id") == run_id else None
