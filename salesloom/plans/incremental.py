"""Queries on order versions and incremental loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.jobs import etl, extract, incremental, refresh
from salesloom.operators import versions
from salesloom.operators.sets import union_all
from salesloom.plans.categories import SALES_BY_CATEGORY_YEAR_SQL
from salesloom.plans.products import TOP_PRODUCTS_SQL
from salesloom.plans.revenue import SALES_BY_YEAR_SQL, SUMMARY_METRICS_SQL
from salesloom.scratch import materialize
from salesloom.settings import Settings
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables, read_table

FULL_LOAD_TIME = datetime(2015, 1, 1)

ORDER_STATE_COLUMNS = (
    "sales_order_id",
    "revision_number",
    "order_date",
    "status",
    "customer_id",
    "total_due",
    "modified_date",
)

ALL_VERSIONS_SQL = """
SELECT *, NULL::TIMESTAMP AS extracted_at FROM order_header
UNION ALL BY NAME SELECT * FROM order_header_changes
"""

KEEP_LATEST_SQL = """
QUALIFY row_number() OVER (
    PARTITION BY sales_order_id ORDER BY modified_date DESC NULLS LAST, extracted_at DESC NULLS LAST
) = 1
"""


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extracts to the latest version of each order, with its source row count."""
    extracts = read_table(spark, data_dir, "order_header_changes")
    return versions.latest(
        extracts.select(*ORDER_STATE_COLUMNS, "extracted_at"),
        F.count("*").alias("rows_seen"),
    )


LATEST_ORDER_VERSIONS_SQL = f"""
SELECT sales_order_id, revision_number, order_date, status, customer_id, total_due, modified_date,
       extracted_at, count(*) OVER (PARTITION BY sales_order_id) AS rows_seen
FROM order_header_changes {KEEP_LATEST_SQL}
"""


def incremental_order_load(
    spark: SparkSession, data_dir: str, last_load: datetime = FULL_LOAD_TIME
) -> DataFrame:
    """Store the orders, upsert those modified since `last_load`, and return the stored table."""
    tables = SalesTables.in_folder(spark, data_dir)
    store = incremental.open_store(spark, Lake.scratch(spark), tables["order_header"])
    incremental.load_modified(store, tables["order_header_changes"], last_load)
    return store.read().select(*ORDER_STATE_COLUMNS)


MERGED_ORDERS_SQL = f"""
SELECT sales_order_id, revision_number, order_date, status, customer_id, total_due, modified_date
FROM ({ALL_VERSIONS_SQL}) WHERE extracted_at IS NULL OR modified_date > TIMESTAMP '2015-01-01'
{KEEP_LATEST_SQL}
"""


def incremental_load_restart(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (datetime(2015, 1, 15), datetime(2015, 2, 1)),
    stopped_run: int = 2,
) -> DataFrame:
    """Simulate failure recovery for the incremental load and return one table summary row per run.

    Each run applies the extracts taken before its run time, and a final run applies the rest. Run
    number `stopped_run` is aborted after staging its files but before publishing, then restarted.
    """
    tables = SalesTables.in_folder(spark, data_dir)
    lake = Lake.scratch(spark)
    orders = tables["order_header"]
    extracts = tables["order_header_changes"]
    run_summaries = []
    for run_no, cutoff in enumerate([*run_times, None], start=1):
        run_id = f"run-{run_no}"
        if run_no == stopped_run:
            aborted_store = incremental.open_store(spark, lake, orders)
            incremental.stage_extracts(aborted_store, extracts, run_id, cutoff)
        store = incremental.open_store(spark, lake, orders)
        version = incremental.load_extracts(store, extracts, run_id, cutoff)
        summary_df = incremental.describe_version(store, version)
        run_summaries.append(summary_df.select(F.lit(run_no).alias("run_no"), "*"))
    return union_all(run_summaries)


LOAD_RUNS_SQL = " UNION ALL ".join(
    f"""(
    WITH kept AS (
        SELECT *, extracted_at >= TIMESTAMP '{start}' AS from_this_run,
               sales_order_id IN (
                   SELECT sales_order_id FROM ({ALL_VERSIONS_SQL})
                   WHERE extracted_at IS NULL OR extracted_at < TIMESTAMP '{start}'
               ) AS was_present
        FROM ({ALL_VERSIONS_SQL}) WHERE extracted_at IS NULL OR extracted_at < TIMESTAMP '{end}'
        {KEEP_LATEST_SQL}
    )
    SELECT {run_no} AS run_no, count(*) AS order_count,
           count(*) FILTER (NOT was_present) AS inserted,
           count(*) FILTER (was_present AND from_this_run) AS updated,
           sum(total_due)::DECIMAL(29, 4) AS total_revenue, max(modified_date) AS latest_modified
    FROM kept
    )"""
    for run_no, start, end in [
        (1, "-infinity", "2015-01-15"),
        (2, "2015-01-15", "2015-02-01"),
        (3, "2015-02-01", "infinity"),
    ]
)


def incremental_load_audit(
    spark: SparkSession, data_dir: str, last_load: datetime = FULL_LOAD_TIME
) -> DataFrame:
    """Report the incremental load outcome for each changed order, including missed changes."""
    tables = SalesTables.in_folder(spark, data_dir)
    return versions.audit_load(
        tables["order_header"], tables["order_header_changes"], last_load
    )


INCREMENTAL_LOAD_AUDIT_SQL = """
WITH changed AS (
    SELECT sales_order_id, max(modified_date) AS change_modified,
           count(DISTINCT modified_date) AS versions
    FROM order_header_changes GROUP BY 1
)
SELECT c.sales_order_id,
       CASE WHEN h.modified_date > change_modified THEN 'stale'
            WHEN change_modified <= TIMESTAMP '2015-01-01' THEN 'missed'
            WHEN h.sales_order_id IS NOT NULL THEN 'update' ELSE 'insert' END AS outcome,
       h.modified_date AS stored_modified, change_modified, versions
FROM changed c LEFT JOIN order_header h ON h.sales_order_id = c.sales_order_id
"""


def incremental_category_refresh(
    spark: SparkSession, data_dir: str, last_load: datetime = FULL_LOAD_TIME
) -> DataFrame:
    """Publish the monthly category table, load the changed orders, and return the refreshed table."""
    tables = SalesTables.in_folder(spark, data_dir)
    lake = Lake.scratch(spark)
    store = incremental.open_store(spark, lake, tables["order_header"])
    refresh.refresh_category_table(store, tables, lake)
    incremental.load_modified(store, tables["order_header_changes"], last_load)
    return refresh.refresh_category_table(store, tables, lake)


REFRESHED_CATEGORY_SALES_SQL = f"""
WITH merged AS ({MERGED_ORDERS_SQL})
SELECT * FROM (WITH order_header AS (SELECT * FROM merged) {SALES_BY_CATEGORY_YEAR_SQL})
"""


def nightly_sales_run(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (datetime(2015, 2, 1),),
) -> DataFrame:
    """Populate a lake, run the nightly job on it, and return all published rows after each run.

    Each run applies the extracts taken before its run time, and a final run applies the rest.
    """
    settings = Settings.trial(spark, data_dir)
    tables = extract.snapshot(spark, settings)
    lake = settings.lake
    refresh.refresh_analytics(
        incremental.open_snapshot_store(spark, lake), tables, lake
    )
    extracts = read_table(spark, data_dir, "order_header_changes")
    run_results = []
    for run_no, cutoff in enumerate([*run_times, None], start=1):
        published_tables = refresh.run_nightly(
            spark, lake, extracts, f"night-{run_no}", cutoff
        )
        analytics_df = etl.union_analytics_tables(published_tables).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        run_results.append(materialize(analytics_df))
    return union_all(run_results)


ANALYTICS_ROWS_SQL = f"""
SELECT 'sales_by_category_year' AS section, year::INT AS year, month, category_name,
       NULL::VARCHAR AS product_name, total_revenue, total_quantity,
       NULL::BIGINT AS unique_customers, order_line_count AS source_rows,
       avg_line_total AS mean_value
FROM ({SALES_BY_CATEGORY_YEAR_SQL})
UNION ALL
SELECT 'top_products', NULL, NULL, category_name, product_name, total_revenue, total_quantity,
       NULL, order_count, avg_unit_price
FROM ({TOP_PRODUCTS_SQL})
UNION ALL
SELECT 'sales_by_year', year, NULL, NULL, NULL, total_revenue, NULL, unique_customers,
       order_count, avg_order_value
FROM ({SALES_BY_YEAR_SQL})
UNION ALL
SELECT 'summary_metrics', NULL, NULL, NULL, NULL, total_revenue, NULL, unique_customers,
       total_orders, avg_order_value
FROM ({SUMMARY_METRICS_SQL})
"""

NIGHTLY_ANALYTICS_SQL = " UNION ALL ".join(f"""(
    WITH merged AS (
        SELECT * FROM ({ALL_VERSIONS_SQL})
        WHERE extracted_at IS NULL OR extracted_at < TIMESTAMP '{end}' {KEEP_LATEST_SQL}
    )
    SELECT {run_no} AS run_no, *
    FROM (WITH order_header AS (SELECT * FROM merged) {ANALYTICS_ROWS_SQL})
    )""" for run_no, end in [(1, "2015-02-01"), (2, "infinity")])


def order_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order with its validity interval (SCD Type 2)."""
    tables = SalesTables.in_folder(spark, data_dir)
    orders = tables["order_header"].select(*ORDER_STATE_COLUMNS).drop("revision_number")
    return versions.build_revision_history(orders, tables["order_header_changes"])


ORDER_REVISION_HISTORY_SQL = f"""
SELECT sales_order_id, row_number() OVER edits::INT AS version_no, modified_date AS valid_from,
       lead(modified_date) OVER edits AS valid_to, order_date, status, customer_id, total_due
FROM (
    SELECT * FROM ({ALL_VERSIONS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_id, modified_date ORDER BY extracted_at DESC NULLS LAST
    ) = 1
)
WINDOW edits AS (PARTITION BY sales_order_id ORDER BY modified_date NULLS FIRST)
"""


def orders_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2015, 2, 1)
) -> DataFrame:
    """Return a snapshot of the orders as of `moment`, for reproducing a month-end report."""
    tables = SalesTables.in_folder(spark, data_dir)
    orders = tables["order_header"].select(*ORDER_STATE_COLUMNS)
    return versions.snapshot_as_of(orders, tables["order_header_changes"], moment)


ORDERS_AS_OF_SQL = f"""
SELECT sales_order_id, revision_number, order_date, status, customer_id, total_due, modified_date
FROM ({ALL_VERSIONS_SQL}) WHERE modified_date IS NULL OR modified_date <= TIMESTAMP '2015-02-01'
{KEEP_LATEST_SQL}
"""
