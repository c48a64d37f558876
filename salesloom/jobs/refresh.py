"""Incremental refresh of the analytics tables and reports from the order store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import etl, incremental
from salesloom.jobs.reports import REPORT_SECTIONS, run_reports
from salesloom.jobs.steps import step
from salesloom.operators import line_sums, versions
from salesloom.scratch import materialize
from salesloom.sources.lake import Lake
from salesloom.sources.order_store import OrderStore
from salesloom.sources.tables import SalesTables
from salesloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PRODUCT_MONTHS_TABLE = "product_months"


@step("Nightly run")
def run_nightly(
    spark: SparkSession,
    lake: Lake,
    extracts: DataFrame,
    run_id: str,
    before: datetime | None = None,
    run_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Load new extracts, refresh the analytics tables, write the reports and return the tables.

    Idempotent per `run_id`: retrying completes a failed run and is a no-op for a completed one.
    """
    store = incremental.open_snapshot_store(spark, lake)
    success_marker = incremental.get_run_marker_path(store, run_id, "reported")
    if success_marker.exists():
        log.info("Run %s has already finished", run_id)
        return {name: lake.analytics.read(spark, name) for name in REPORT_SECTIONS}
    incremental.load_extracts(store, extracts, run_id, before)
    published = refresh_analytics(
        store, incremental.read_current_tables(spark, lake), lake
    )
    success_marker.write_text(run_reports(spark, lake, run_time).page_path)
    return published


@step("Analytics refresh")
def refresh_analytics(
    store: OrderStore, tables: SalesTables, lake: Lake
) -> dict[str, DataFrame]:
    """Publish all three analytics tables from the same version of the order store."""
    return etl.load(store.spark, _compute_current_analytics(store, tables, lake), lake)


@step("Category refresh")
def refresh_category_table(
    store: OrderStore, tables: SalesTables, lake: Lake
) -> DataFrame:
    """Publish only the monthly category table, which does not require a scan of the orders."""
    category_df = _compute_current_analytics(store, tables, lake)[etl.CATEGORY_TABLE]
    return lake.analytics.publish(category_df, etl.CATEGORY_TABLE)


def _compute_current_analytics(
    store: OrderStore, tables: SalesTables, lake: Lake
) -> dict[str, DataFrame]:
    """Build the analytics tables from product-month aggregates persisted in the processed zone.

    The aggregates record the order store version they reflect and are rebuilt once per full load.
    After that they are updated incrementally, reassigning only lines of orders whose month changed.
    """
    order_version = store.require_latest()
    current_tables = tables.replacing(order_header=store.read(order_version))
    agg_table = VersionedTable(store.spark, lake.processed.path(PRODUCT_MONTHS_TABLE))
    agg_version = agg_table.latest()
    if (
        not agg_version
        or agg_version.notes["order_version"] < order_version.notes["full_load"]
    ):
        agg_df = line_sums.summarize_by_product(current_tables, "year", "month")
        agg_version = agg_table.publish(
            agg_df, after=agg_version, order_version=order_version.number
        )
    elif agg_version.notes["order_version"] < order_version.number:
        changes_df = store.changes_between(
            agg_version.notes["order_version"], order_version
        )
        month_moves_df = materialize(versions.compute_month_moves(changes_df))
        agg_df = line_sums.apply_month_moves(
            agg_table.read(agg_version), month_moves_df, tables["order_detail"]
        )
        agg_version = agg_table.publish(
            agg_df, after=agg_version, order_version=order_version.number
        )
    return etl.build_analytics_tables(agg_table.read(agg_version), current_tables)
