"""Tests that physical plans scale to large tables: pushdown, shuffles, skew and bucketing."""

import re

import pytest

from salesloom.jobs import incremental, layout
from salesloom.operators import baskets, hot_keys, lookups
from salesloom.operators.key_ranges import prune_by_key_ranges
from salesloom.operators.products import performance
from salesloom.plans import (
    categories,
    customers,
    estimates,
    files,
    lines,
    orders,
    products,
    quality,
)
from salesloom.scratch import materialize
from salesloom.sources.tables import SalesTables, read_table
from tests import rows

pytestmark = pytest.mark.usefixtures("like_large_tables")


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_keys(df):
    return sorted(
        re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))
    )


def get_ancestor_operators(plan, marker):
    """Return the operator names from the plan node containing `marker` up to the root."""
    nodes = re.findall(r"^(\W*)(\w+)", plan[: plan.index(marker)], re.MULTILINE)
    ancestors = [nodes.pop()]
    for indent, name in reversed(nodes):
        if len(indent) < len(ancestors[-1][0]):
            ancestors.append((indent, name))
    return [name for _, name in ancestors]


def unpublished_product_performance(spark, folder):
    return performance(SalesTables.in_folder(spark, folder))


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed multi-file tables where one order and one customer hold a third of the rows."""
    ids = range(30_000)
    single_file_dir = rows.write_tables(
        tmp_path_factory.mktemp("whole"),
        order_header=[rows.order(n, "2013-01-01", n if n % 3 else 0, n) for n in ids],
        order_detail=rows.lines(*[(n if n % 3 else 0, n % 997, n) for n in ids]),
        sales_customer=[{"customer_id": n} for n in ids],
        **rows.make_catalogue(Boats=range(997)),
    )
    folder = tmp_path_factory.mktemp("hot")
    for name in (
        "order_header",
        "order_detail",
        "sales_customer",
        *rows.make_catalogue(),
    ):
        read_table(spark, single_file_dir, name).repartition(4).write.parquet(
            f"{folder}/{name}"
        )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (orders.high_value_orders, "GreaterThan(total_due"),
        (orders.orders_since, "GreaterThanOrEqual(order_date"),
        (products.inventory_cover, "GreaterThanOrEqual(order_date"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd_dir, query, pushed):
    assert pushed in get_physical_plan(query(spark, odd_dir))


def test_category_totals_shuffle_lines_once_and_prune_unused_columns(spark, odd_dir):
    totals_df = categories.sales_by_category_year(spark, odd_dir)
    assert get_shuffle_keys(totals_df) == ["sales_order_id", "sales_order_id", "year"]
    assert not re.search(
        "unit_price|customer_id|standard_cost", get_physical_plan(totals_df)
    )


def test_catalogue_is_broadcast_only_within_size_limit(spark, odd_dir, monkeypatch):
    assert get_shuffle_keys(lines.categorized_lines(spark, odd_dir)) == []
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert "Broadcast" not in get_physical_plan(lines.categorized_lines(spark, odd_dir))


@pytest.mark.parametrize(
    "query", [orders.first_orders, customers.top_customers, products.top_products]
)
def test_top_n_queries_avoid_global_sort(spark, odd_dir, query):
    assert "TakeOrderedAndProject" in get_physical_plan(query(spark, odd_dir))


@pytest.mark.parametrize(
    "query", [customers.customer_rank_by_year, products.top_products_per_category]
)
def test_rank_limits_apply_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, odd_dir))
    )


def test_yearly_order_ranking_avoids_window_operator(spark, odd_dir):
    assert "Window" not in get_physical_plan(
        orders.orders_ranked_in_year(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        lines.sales_view,
        categories.sales_by_category_year,
        products.top_products,
        unpublished_product_performance,
        estimates.approx_product_reach,
        orders.orders_with_customer,
    ],
)
def test_hot_key_rows_bypass_shuffle(spark, hot_dir, monkeypatch, query):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 1_000)
    plan = get_physical_plan(query(spark, hot_dir))
    assert re.search(r"BroadcastHashJoin \[(sales_order_id|customer_id)", plan)
    assert re.search(r"NOT \((sales_order_id|customer_id)#\w+ = 0\)", plan)


@pytest.mark.parametrize("query", [lines.sales_view, categories.sales_by_category_year])
def test_aqe_handles_skew_below_hot_key_threshold(
    spark, hot_dir, set_conf, monkeypatch, query
):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 1_000_000)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    result_df = query(spark, hot_dir)
    result_df.collect()
    assert "Join(skew=true)" in get_physical_plan(result_df)


def test_bucketed_join_avoids_shuffle_regardless_of_skew(spark, odd_dir, hot_dir):
    for folder in (odd_dir, hot_dir):
        assert get_shuffle_keys(files.bucketed_order_lines(spark, folder)) == []


@pytest.mark.parametrize("split", [False, True])
def test_catalog_table_uses_bucketed_scan_unless_split_is_requested(
    spark, hot_dir, lake, split
):
    orders_df = read_table(spark, hot_dir, "order_header")
    bucketed_df = layout.bucket_by_customer(orders_df, lake, split_buckets=split)
    plan = get_physical_plan(bucketed_df.groupBy("customer_id").count())
    assert f"default.{layout.ORDERS_BY_CUSTOMER_TABLE}" in plan
    assert ("Bucketed: true" in plan) != split
    assert bucketed_df.count() == 30_000


def test_bucket_file_count_depends_on_bucket_size_not_input_partitions(
    spark, hot_dir, lake, set_conf
):
    orders_df = read_table(spark, hot_dir, "order_header").repartition(16)
    assert len(layout.bucket_by_customer(orders_df, lake).inputFiles()) == 10
    set_conf("spark.sql.shuffle.partitions", "199")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128k")
    bucketed_df = layout.bucket_by_customer(
        read_table(spark, hot_dir, "order_header"), lake
    )
    assert 10 < len(bucketed_df.inputFiles()) < 20


def test_merge_and_read_do_not_shuffle_stored_orders(spark, hot_dir, lake, set_conf):
    set_conf("spark.sql.shuffle.partitions", "13")
    store = incremental.open_store(
        spark, lake, read_table(spark, hot_dir, "order_header")
    )
    plans, original_stage = [], store.stage
    store.stage = lambda df: plans.append(get_physical_plan(df)) or original_stage(df)
    for day in ("2015-01-02", "2015-01-03"):
        store.merge(
            rows.make_df(spark, "order_header_changes", [rows.change(5, day, day)])
        )

    for plan in (*plans, get_physical_plan(store.read())):
        ancestors = " ".join(get_ancestor_operators(plan, "Bucketed: true"))
        assert "Join" in ancestors and "Exchange" not in ancestors


def test_key_range_pruning_skips_files_between_old_and_recent_ids(spark, tmp_path):
    spark.range(100_000, numPartitions=10).write.parquet(f"{tmp_path}/orders")
    batch_df = spark.createDataFrame(
        zip([3, None, *range(99_000, 99_500), 2**62]), "id long"
    )
    pruned_df = prune_by_key_ranges(
        spark.read.parquet(f"{tmp_path}/orders"), batch_df, "id"
    )
    assert len(pruned_df.collect()) == 501
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_key_range_pruning_keeps_all_matches_for_many_sparse_ids(spark):
    batch_df = spark.range(-(10**7), 10**7, 1_000)
    assert prune_by_key_ranges(batch_df, batch_df, "id").count() == 20_000
    assert prune_by_key_ranges(batch_df, batch_df.limit(0), "id").isEmpty()


def test_quantile_sketches_keep_scan_parallelism_and_merge_in_two_stages(
    spark, odd_dir
):
    plan = get_physical_plan(estimates.approx_order_value_quantiles(spark, odd_dir))
    assert "Coalesce" not in plan
    assert re.search(
        r"partial_kll_merge.*hashpartitioning\(year#\d+, group#", plan, re.DOTALL
    )


def test_frequent_itemsets_explode_input_once_per_level(spark, odd_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        baskets,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    baskets.find_frequent_itemsets(read_table(spark, odd_dir, "order_detail"))
    explode_counts = [plan.count("Generate") for plan in plans]
    assert max(explode_counts) == 1 and sum(explode_counts) >= 3


def test_product_performance_and_orphan_checks_shuffle_line_keys_once(spark, odd_dir):
    shuffle_keys = get_shuffle_keys(unpublished_product_performance(spark, odd_dir))
    assert shuffle_keys == [
        "category_name",
        "product_id",
        "sales_order_id",
        "sales_order_id",
    ]
    assert len(get_shuffle_keys(quality.dq_orphans(spark, odd_dir))) == 5
