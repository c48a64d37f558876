"""Tests that queries match their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesloom.commands import get_named_queries
from salesloom.operators import lookups
from salesloom.plans import (
    baskets,
    categories,
    customers,
    files,
    incremental,
    lines,
    loads,
    orders,
    products,
    quality,
    reconciliation,
    revenue,
    segments,
    streams,
)
from tests.comparing import assert_matches_sql
from tests.conftest import LARGE_TABLE_CONF

SQL_BY_QUERY = {
    baskets.products_bought_together: baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    baskets.frequent_product_sets: baskets.FREQUENT_PRODUCT_SETS_SQL,
    categories.sales_by_category_year: categories.SALES_BY_CATEGORY_YEAR_SQL,
    categories.sql_sales_by_category: categories.CATEGORY_YEAR_ORDERS_SQL,
    categories.category_year_with_unknown: categories.CATEGORY_YEAR_WITH_UNKNOWN_SQL,
    categories.category_share: categories.CATEGORY_SHARE_SQL,
    categories.category_price_volume: categories.CATEGORY_PRICE_VOLUME_SQL,
    categories.category_mom_growth: categories.CATEGORY_MOM_GROWTH_SQL,
    categories.category_revenue_trend: categories.CATEGORY_REVENUE_TREND_SQL,
    categories.dashboard_sales_mart: categories.DASHBOARD_SALES_MART_SQL,
    customers.top_customers: customers.TOP_CUSTOMERS_SQL,
    customers.customer_rank_by_year: customers.CUSTOMER_RANK_BY_YEAR_SQL,
    customers.sales_by_customer: customers.SALES_BY_CUSTOMER_SQL,
    customers.customer_cohort_retention: customers.CUSTOMER_COHORT_RETENTION_SQL,
    customers.customer_order_gaps: customers.CUSTOMER_ORDER_GAPS_SQL,
    customers.customer_revenue_deciles: customers.CUSTOMER_REVENUE_DECILES_SQL,
    files.report_csv_export: products.TOP_PRODUCTS_SQL,
    files.report_json_export: categories.SALES_BY_CATEGORY_YEAR_SQL,
    files.order_csv_export: files.EXPORTED_ORDERS_SQL,
    files.csv_order_ingest: files.CSV_ORDER_OUTCOMES_SQL,
    files.bucketed_customer_orders: files.BUYER_HISTORIES_SQL,
    files.bucketed_order_lines: lines.ORDER_LINES_SQL,
    incremental.latest_order_versions: incremental.LATEST_ORDER_VERSIONS_SQL,
    incremental.incremental_order_load: incremental.MERGED_ORDERS_SQL,
    incremental.incremental_load_restart: incremental.LOAD_RUNS_SQL,
    incremental.incremental_load_audit: incremental.INCREMENTAL_LOAD_AUDIT_SQL,
    incremental.incremental_category_refresh: incremental.REFRESHED_CATEGORY_SALES_SQL,
    incremental.nightly_sales_run: incremental.NIGHTLY_ANALYTICS_SQL,
    incremental.order_revision_history: incremental.ORDER_REVISION_HISTORY_SQL,
    incremental.orders_as_of: incremental.ORDERS_AS_OF_SQL,
    lines.order_lines: lines.ORDER_LINES_SQL,
    lines.sales_view: lines.SALES_VIEW_SQL,
    lines.categorized_lines: lines.CATEGORIZED_LINES_SQL,
    lines.verified_sales_write: lines.VERIFIED_SALES_WRITE_SQL,
    loads.sales_full_run: loads.RUN_METRICS_SQL,
    loads.sales_etl_run: loads.ANALYTICS_TOTALS_SQL,
    loads.category_year_etl: loads.CATEGORY_YEAR_TOTALS_SQL,
    loads.raw_zone_snapshot: loads.TABLE_SIZES_SQL,
    orders.order_projection: orders.ORDER_PROJECTION_SQL,
    orders.orders_with_year_month: orders.ORDERS_WITH_YEAR_MONTH_SQL,
    orders.high_value_orders: orders.HIGH_VALUE_ORDERS_SQL,
    orders.orders_since: orders.ORDERS_SINCE_SQL,
    orders.first_orders: orders.FIRST_ORDERS_SQL,
    orders.orders_with_customer: orders.ORDERS_WITH_CUSTOMER_SQL,
    orders.orders_ranked_in_year: orders.ORDERS_RANKED_IN_YEAR_SQL,
    products.top_products: products.TOP_PRODUCTS_SQL,
    products.top_products_per_category: products.TOP_PRODUCTS_PER_CATEGORY_SQL,
    products.product_units: products.PRODUCT_UNITS_SQL,
    products.product_performance: products.PRODUCT_PERFORMANCE_SQL,
    products.product_margin_by_year: products.PRODUCT_MARGIN_BY_YEAR_SQL,
    products.product_abc_classes: products.PRODUCT_ABC_CLASSES_SQL,
    products.product_hierarchy_totals: products.PRODUCT_HIERARCHY_TOTALS_SQL,
    products.inventory_cover: products.INVENTORY_COVER_SQL,
    products.inventory_value: products.INVENTORY_VALUE_SQL,
    quality.source_validation: quality.SOURCE_VALIDATION_SQL,
    quality.dq_profile: quality.COLUMN_PROFILE_SQL,
    quality.dq_duplicates: quality.DUPLICATE_COUNTS_SQL,
    quality.dq_range: quality.RANGE_VIOLATIONS_SQL,
    quality.dq_orphans: quality.ORPHAN_COUNTS_SQL,
    quality.dq_order_total_mismatch: quality.ORDER_TOTAL_MISMATCHES_SQL,
    quality.dq_report: quality.QUALITY_REPORT_SQL,
    reconciliation.revenue_bridge: reconciliation.REVENUE_BRIDGE_SQL,
    reconciliation.restated_months: reconciliation.RESTATED_MONTHS_SQL,
    reconciliation.double_entered_lines: reconciliation.DOUBLE_ENTERED_LINES_SQL,
    revenue.sales_by_year: revenue.SALES_BY_YEAR_SQL,
    revenue.sales_by_year_basic: revenue.SALES_BY_YEAR_BASIC_SQL,
    revenue.summary_metrics: revenue.SUMMARY_METRICS_SQL,
    revenue.summary_metrics_exact: revenue.SUMMARY_METRICS_EXACT_SQL,
    revenue.monthly_revenue: revenue.MONTHLY_REVENUE_SQL,
    revenue.daily_rolling_sales: revenue.DAILY_ROLLING_SALES_SQL,
    revenue.mom_growth: revenue.MOM_GROWTH_SQL,
    revenue.salesperson_year_growth: revenue.SALESPERSON_YEAR_GROWTH_SQL,
    segments.rfm_scores: segments.RFM_SCORES_SQL,
    segments.customer_segmentation: segments.CUSTOMER_SEGMENTATION_SQL,
    segments.rfm_segment_migration: segments.RFM_SEGMENT_MIGRATION_SQL,
    streams.stream_order_upsert: streams.CURRENT_ORDERS_SQL,
    streams.stream_monthly_revenue: streams.CURRENT_MONTHLY_REVENUE_SQL,
    streams.stream_extract_quality: streams.EXTRACT_QUALITY_SQL,
    streams.stream_high_value_alerts: streams.HIGH_VALUE_VERSIONS_SQL,
    streams.stream_sales_by_category: categories.SALES_BY_CATEGORY_YEAR_SQL,
    streams.stream_order_lines: lines.ORDER_LINES_SQL,
}

# No SQL equivalent. Other modules test these against brute force, error bounds or held-out data.
PROPERTY_TESTED_QUERIES = {
    "approx_order_value_quantiles",
    "approx_product_reach",
    "approx_rfm_scores",
    "approx_unique_customers",
    "configured_table_extract",
    "customer_cluster_count",
    "customer_clusters",
    "order_files_by_customer",
    "product_recommendations",
    "recommendation_accuracy",
    "repeat_purchase_model",
    "sales_report_run",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark):
    """Compare each selected query with its SQL on one dataset and return the completed futures.

    Planning dominates the run time of queries this small, so they run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    spark_conf = LARGE_TABLE_CONF if request.param == "odd" else {}

    def compare_with_sql(query):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        assert_matches_sql(query(session, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    queries = {test.callspec.params["query"] for test in selected_tests}
    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(compare_with_sql, query) for query in queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    "query",
    [
        lines.sales_view,
        categories.sql_sales_by_category,
        products.product_hierarchy_totals,
        products.product_abc_classes,
        quality.dq_duplicates,
    ],
)
def test_query_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, odd_dir, like_large_tables, monkeypatch, query
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


def test_all_named_queries_are_covered():
    assert (
        get_named_queries().keys()
        == {query.__name__ for query in SQL_BY_QUERY} | PROPERTY_TESTED_QUERIES
    )
