"""Tests that task count, not task size, grows with the input and that results are unchanged."""

import re

import pytest

from salesloom.jobs.sales_view import publish_sales_view
from salesloom.operators import (
    hierarchy,
    hot_keys,
    lines,
    lookups,
    products,
    task_sizes,
)
from salesloom.sources import buckets
from salesloom.sources.tables import SalesTables
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_large_tables")


def assert_tasks_scale_with_lines(spark, folder, monkeypatch, operator):
    tables = SalesTables.in_folder(spark, folder)
    expected = operator(tables).collect()
    min_tasks = spark.sparkContext.defaultParallelism + 9
    task_bytes = lookups.scanned_bytes(tables["order_detail"]) // min_tasks
    monkeypatch.setattr(task_sizes, "TASK_BYTES", task_bytes)
    result_df = operator(tables)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(sales_order_id#\w+, (\d+)\)", plan
    )
    assert partition_counts and min(map(int, partition_counts)) >= min_tasks
    assert_same_rows(result_df, expected)


def test_hierarchy_totals(spark, odd_dir, monkeypatch):
    assert_tasks_scale_with_lines(spark, odd_dir, monkeypatch, hierarchy.totals)


def test_product_performance_with_hot_keys(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 3)
    assert_tasks_scale_with_lines(spark, odd_dir, monkeypatch, products.performance)


def test_product_performance_when_orders_fit_broadcast_threshold(
    spark, odd_dir, monkeypatch, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "64m")
    assert_tasks_scale_with_lines(spark, odd_dir, monkeypatch, products.performance)
    result_df = products.performance(SalesTables.in_folder(spark, odd_dir))
    assert (
        "SortMergeJoin [sales_order_id"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sales_view(spark, odd_dir, monkeypatch):
    assert_tasks_scale_with_lines(spark, odd_dir, monkeypatch, lines.sales_view)


def test_sales_view_write_tasks_stay_small_when_orders_fit_broadcast_threshold(
    spark, odd_dir, lake, monkeypatch, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "64m")
    tables = SalesTables.in_folder(spark, odd_dir)
    expected = publish_sales_view(tables, lake).collect()
    min_tasks = spark.sparkContext.defaultParallelism + 9
    task_bytes = lookups.scanned_bytes(tables["order_detail"]) // min_tasks
    monkeypatch.setattr(task_sizes, "TASK_BYTES", task_bytes)
    assert_same_rows(publish_sales_view(tables, lake), expected)
    files = spark.read.parquet(lake.processed.path("sales_view")).inputFiles()
    partition_ids = {re.search(r"/part-(\d+)", file)[1] for file in files}
    assert len(partition_ids) > 4 * tables["order_detail"].rdd.getNumPartitions()


@pytest.mark.parametrize("megabytes", [300, 2_000, 100_000])
def test_buckets_stay_small_enough_to_sort_in_memory(spark, monkeypatch, megabytes):
    monkeypatch.setattr(buckets, "scanned_bytes", lambda _: megabytes * 2**20)
    assert megabytes / buckets.estimate_bucket_count(spark.range(1)) <= 16
