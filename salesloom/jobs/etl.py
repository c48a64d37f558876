"""Extract, validate, transform and load the source tables into the analytics zone."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from salesloom.functions.amounts import sum_or_zero
from salesloom.jobs.extract import open_sources
from salesloom.jobs.steps import step
from salesloom.jobs.validation import warn_of_gaps
from salesloom.operators import categories, line_sums, products, revenue
from salesloom.operators.sets import union_all
from salesloom.schemas import LINE_AMOUNT, SALES_VIEW_TABLES, TEXT, build_schema
from salesloom.scratch import materialize
from salesloom.session import map_concurrently, run_concurrently
from salesloom.settings import Settings
from salesloom.sources.lake import Lake, PublishTransaction
from salesloom.sources.tables import SalesTables

log = logging.getLogger(__name__)

YEAR_TABLE = "sales_by_year"
PRODUCT_TABLE = "top_products"
CATEGORY_TABLE = "sales_by_category_year"
CATEGORY_YEAR_TOTALS = "category_year_totals"

# Maps each analytics table to the column holding its source row count.
_SOURCE_COUNT_COLUMNS = {
    YEAR_TABLE: "order_count",
    PRODUCT_TABLE: "order_count",
    CATEGORY_TABLE: "order_line_count",
}
_UNIFIED_COLUMN_NAMES = {
    **dict.fromkeys(["order_count", "order_line_count", "total_orders"], "source_rows"),
    **dict.fromkeys(
        ["avg_order_value", "avg_unit_price", "avg_line_total"], "mean_value"
    ),
}
_UNIFIED_SCHEMA = build_schema(
    section=TEXT,
    **dict.fromkeys(["year", "month"], IntegerType()),
    **dict.fromkeys(["category_name", "product_name"], TEXT),
    total_revenue=LINE_AMOUNT,
    **dict.fromkeys(["total_quantity", "unique_customers", "source_rows"], LongType()),
    mean_value=DoubleType(),
)


@step("ETL")
def run_etl(
    spark: SparkSession, settings: Settings, tables: SalesTables | None = None
) -> dict[str, DataFrame]:
    """Publish the three analytics tables and return DataFrames that read them.

    Reads the configured source unless `tables` is given. Data quality issues only log warnings, so
    validation runs concurrently with the transform; nothing is published until both succeed. An
    interrupted run leaves the existing tables intact and is safe to retry.
    """
    tables = tables or open_sources(spark, settings)
    _, results = run_concurrently(
        spark,
        lambda: warn_of_gaps(tables.pick(settings.tables)),
        lambda: transform(tables),
    )
    return load(spark, results, settings.lake)


def transform(tables: SalesTables) -> dict[str, DataFrame]:
    """Compute the analytics tables, keyed by name.

    The only large join, between order lines and orders, runs once. Its two consumers share a
    materialized aggregate per product and month rather than the joined rows.
    """
    return build_analytics_tables(
        materialize(line_sums.summarize_by_product(tables, "year", "month")), tables
    )


def build_analytics_tables(
    product_months: DataFrame, tables: SalesTables
) -> dict[str, DataFrame]:
    """Build the analytics tables, keyed by name, from line aggregates per product and month."""
    return {
        YEAR_TABLE: revenue.yearly_overview(tables["order_header"]),
        PRODUCT_TABLE: products.best_sellers(product_months, tables),
        CATEGORY_TABLE: categories.format_monthly_report(
            categories.roll_up_to_category_months(product_months, tables)
        ),
    }


def load(
    spark: SparkSession, results: Mapping[str, DataFrame], lake: Lake
) -> dict[str, DataFrame]:
    """Stage and verify all tables, then publish them to the analytics zone and read them back."""
    with PublishTransaction(spark, lake.analytics) as txn:
        map_concurrently(
            spark, lambda name: txn.write_verified(results[name], name), results
        )
    return {name: txn.published(name) for name in results}


def union_analytics_tables(published: Mapping[str, DataFrame]) -> DataFrame:
    """Union the analytics tables and summary metrics into one schema, labeled by `section`."""
    sections = {
        **published,
        "summary_metrics": revenue.headline_metrics(published[YEAR_TABLE]),
    }

    def align_schema(section: str) -> DataFrame:
        df = sections[section].withColumnsRenamed(_UNIFIED_COLUMN_NAMES)
        columns = {name: F.col(name) for name in df.columns} | {
            "section": F.lit(section)
        }
        return df.select(
            [
                columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in _UNIFIED_SCHEMA
            ]
        )

    return union_all(map(align_schema, sections))


def describe_analytics(published: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, total revenue and source row count of each analytics table."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum("total_revenue").cast(LINE_AMOUNT).alias("total_revenue"),
            sum_or_zero(_SOURCE_COUNT_COLUMNS[name]).alias("source_rows"),
        )
        for name, df in published.items()
    )


@step("Category load")
def run_category_year_etl(spark: SparkSession, settings: Settings) -> DataFrame:
    """Publish only the revenue per year and category, skipping validation."""
    required_tables = {name: settings.tables[name] for name in SALES_VIEW_TABLES}
    tables = open_sources(spark, replace(settings, tables=required_tables))
    log.info("Read %d orders", tables["order_header"].count())
    return settings.lake.analytics.publish(
        categories.sales_by_year(tables), CATEGORY_YEAR_TOTALS
    )
