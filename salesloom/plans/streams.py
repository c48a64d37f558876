"""Queries that backfill a streaming job from a stored table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs.incremental import open_store
from salesloom.plans.incremental import (
    ALL_VERSIONS_SQL,
    KEEP_LATEST_SQL,
    ORDER_STATE_COLUMNS,
)
from salesloom.scratch import new_scratch_path
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables, read_table
from salesloom.streaming.first_sightings import HighValueAlerts
from salesloom.streaming.job import Landing
from salesloom.streaming.lines import CategorySales, OrderLineJoin
from salesloom.streaming.orders import ExtractQuality, MonthlyRevenue, OrderUpsert


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed extracts into the stored order table and return that table."""
    extract_source = Landing.of_table(data_dir, "order_header_changes")
    store = open_store(
        spark, Lake.scratch(spark), read_table(spark, data_dir, "order_header")
    )
    job = OrderUpsert(
        spark, new_scratch_path(spark, "order-upsert"), extract_source, store
    )
    return job.catch_up().select(*ORDER_STATE_COLUMNS)


CURRENT_ORDERS_SQL = f"""
SELECT sales_order_id, revision_number, order_date, status, customer_id, total_due, modified_date
FROM ({ALL_VERSIONS_SQL}) {KEEP_LATEST_SQL}
"""


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts and revenue, applying streamed updates to totals and dates."""
    extract_source = Landing.of_table(data_dir, "order_header_changes")
    orders_df = read_table(spark, data_dir, "order_header")
    job = MonthlyRevenue(
        spark, new_scratch_path(spark, "monthly-revenue"), extract_source, orders_df
    )
    return job.catch_up()


CURRENT_MONTHLY_REVENUE_SQL = f"""
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, count(*) AS order_count,
       sum(total_due)::DECIMAL(29, 4) AS monthly_revenue
FROM ({CURRENT_ORDERS_SQL}) GROUP BY 1, 2
"""


def stream_extract_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, negative and late rows per day in the streamed extracts."""
    extract_source = Landing.of_table(data_dir, "order_header_changes")
    return ExtractQuality(
        spark, new_scratch_path(spark, "extract-quality"), extract_source
    ).catch_up()


EXTRACT_QUALITY_SQL = """
SELECT extracted_at::DATE AS extract_date, count(*) AS row_count,
       count(*) - count(DISTINCT (sales_order_id, extracted_at)) AS duplicate_rows,
       count(*) FILTER (order_date IS NULL OR customer_id IS NULL OR total_due IS NULL)
           AS null_rows,
       count(*) FILTER (total_due < 0) AS negative_rows,
       count(*) FILTER (extracted_at > modified_date + INTERVAL 48 HOURS) AS late_rows
FROM order_header_changes GROUP BY 1
"""


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per streamed order version above the threshold, deduplicating redeliveries."""
    extract_source = Landing.of_table(data_dir, "order_header_changes")
    return HighValueAlerts(
        spark, new_scratch_path(spark, "high-value-alerts"), extract_source
    ).catch_up()


HIGH_VALUE_VERSIONS_SQL = """
SELECT DISTINCT sales_order_id, modified_date, customer_id, total_due
FROM order_header_changes WHERE total_due > 10000
"""


def stream_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streamed order lines into monthly sales per category."""
    line_source = Landing.of_table(data_dir, "order_detail")
    tables = SalesTables.in_folder(spark, data_dir)
    return CategorySales(
        spark, new_scratch_path(spark, "category-sales"), line_source, tables
    ).catch_up()


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order line stream to the order header stream."""
    order_source = Landing.of_table(data_dir, "order_header")
    line_source = Landing.of_table(data_dir, "order_detail")
    return OrderLineJoin(
        spark, new_scratch_path(spark, "order-lines"), order_source, line_source
    ).catch_up()
