"""Queries that run the batch jobs end to end and return results for verification."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import etl, extract, full_run, reports
from salesloom.plans.categories import SALES_BY_CATEGORY_YEAR_SQL
from salesloom.plans.lines import SALES_VIEW_SQL
from salesloom.plans.products import TOP_PRODUCTS_SQL
from salesloom.plans.revenue import SALES_BY_YEAR_SQL, SUMMARY_METRICS_SQL
from salesloom.schemas import SCHEMAS_BY_TABLE, CORE_TABLES
from salesloom.settings import Settings, SourceTable
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables


def sales_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot, ETL and report jobs; return summary metrics and report row counts."""
    return full_run.run_all(spark, Settings.trial(spark, data_dir))


RUN_METRICS_SQL = f"""
SELECT *, (SELECT count(*) FROM ({SALES_BY_YEAR_SQL})) AS year_rows,
       (SELECT count(*) FROM ({TOP_PRODUCTS_SQL})) AS product_rows,
       (SELECT count(*) FROM ({SALES_BY_CATEGORY_YEAR_SQL})) AS category_rows
FROM ({SUMMARY_METRICS_SQL})
"""


def sales_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three analytics tables; return row count, revenue and source rows for each."""
    return etl.describe_analytics(etl.run_etl(spark, Settings.trial(spark, data_dir)))


ANALYTICS_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count,"
    " sum(total_revenue)::DECIMAL(38, 6) AS total_revenue,"
    f" coalesce(sum({count_column}), 0)::BIGINT AS source_rows FROM ({query})"
    for table, query, count_column in [
        ("sales_by_year", SALES_BY_YEAR_SQL, "order_count"),
        ("top_products", TOP_PRODUCTS_SQL, "order_count"),
        ("sales_by_category_year", SALES_BY_CATEGORY_YEAR_SQL, "order_line_count"),
    ]
)


def sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analytics tables and run the reports; return the summary page's table cells."""
    lake = Lake.scratch(spark)
    etl.load(spark, etl.transform(SalesTables.in_folder(spark, data_dir)), lake)
    return reports.run_reports(spark, lake).cells()


def category_year_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category-year ETL job; return the published revenue per year and category."""
    return etl.run_category_year_etl(spark, Settings.trial(spark, data_dir))


CATEGORY_YEAR_TOTALS_SQL = f"""
SELECT year(order_date)::INT AS year, category_name, sum(line_total) AS total_revenue,
       count(*) AS order_line_count, avg(line_total) AS avg_line_total
FROM ({SALES_VIEW_SQL}) WHERE category_name IS NOT NULL GROUP BY 1, 2
"""


def raw_zone_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the core tables to the raw zone; return each copy's shape, null count and ID range."""
    return extract.describe_tables(
        extract.copy_sources(spark, Settings.trial(spark, data_dir))
    )


TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, {len(columns)} AS column_count,"
    f" {' + '.join(f'count(*) FILTER ({column} IS NULL)' for column in columns)} AS null_cells,"
    f" min({columns[0]}) AS min_id, max({columns[0]}) AS max_id FROM {table}"
    for table, columns in (
        (table, SCHEMAS_BY_TABLE[table].names) for table in CORE_TABLES
    )
)


def configured_table_extract(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("product", "nation", "supplier", "orders", "lineitem"),
) -> DataFrame:
    """Extract and validate the given tables; return each column's data type and counts."""
    source_tables = {name: SourceTable(name) for name in tables}
    settings = replace(Settings.trial(spark, data_dir), tables=source_tables)
    return extract.extract_and_validate(spark, settings)
