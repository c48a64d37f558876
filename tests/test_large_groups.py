"""Test that skew-handling operators match the results of a plain window, join or sort."""

import random

import pytest
from pyspark.sql import functions as F

from salesloom.operators import customers, hot_keys, quantiles, versions
from salesloom.operators.sequences import SequenceColumns, add_sequence_columns
from salesloom.plans.customers import CUSTOMER_ORDER_GAPS_SQL
from salesloom.plans.incremental import ORDER_REVISION_HISTORY_SQL, ORDER_STATE_COLUMNS
from salesloom.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("like_large_tables")


def test_row_number_running_sum_lag_and_lead_span_partition_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), n, rng.choice([None, -3, 5]))
        for n in range(300)
    ]
    expected = []
    for group in (None, 1, 2):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        values = [None, *[row[2] for row in group_rows], None]
        for row_number, row in enumerate(group_rows, start=1):
            running_sum = sum(filter(None, values[: row_number + 1]))
            expected.append(
                (
                    *row,
                    row_number,
                    running_sum,
                    values[row_number - 1],
                    values[row_number + 1],
                )
            )

    sequence_columns = SequenceColumns(
        "at", {"so_far": "value"}, {"before": "value"}, {"after": "value"}
    )
    df = spark.createDataFrame(rows, "team long, id long, value long")
    assert_same_rows(
        add_sequence_columns(df, [F.desc("id")], sequence_columns, group_by=["team"]),
        expected,
    )


@pytest.mark.parametrize("max_listed", [0, 1_000])
def test_splits_hot_keys_whether_collected_or_materialized(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(hot_keys, "MAX_LISTED_KEYS", max_listed)
    df = spark.createDataFrame([(key,) for key in (1, 1, 2, *[2**60] * 3)], "id long")
    regular_df, hot_df = hot_keys.split_hot_keys(df, "id", max_rows=2)
    assert_same_rows(regular_df, [(1,), (1,), (2,)])
    assert_same_rows(hot_df, [(2**60,)] * 3)
    assert hot_keys.split_hot_keys(df, "id", max_rows=3)[1] is None


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_listed", [0, 1_000])
def test_skew_join_matches_plain_join(spark, odd_dir, monkeypatch, how, max_listed):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 2)
    monkeypatch.setattr(hot_keys, "MAX_LISTED_KEYS", max_listed)
    lines = read_table(spark, odd_dir, "order_detail")
    orders = read_table(spark, odd_dir, "order_header").select(
        "sales_order_id", "customer_id"
    )
    assert_same_rows(
        hot_keys.join_many_to_one(lines, orders, "sales_order_id", how),
        lines.join(orders, "sales_order_id", how),
    )


@pytest.mark.parametrize("max_window_rows", [0, 10])
def test_order_gaps_with_skewed_customer_ids(spark, odd_dir, max_window_rows):
    gaps_df = customers.order_gaps(
        read_table(spark, odd_dir, "order_header"), max_window_rows
    )
    assert_matches_sql(gaps_df, CUSTOMER_ORDER_GAPS_SQL, odd_dir)


@pytest.mark.parametrize("max_window_rows", [0, 10])
def test_revision_history_with_skewed_order_ids(spark, odd_dir, max_window_rows):
    orders = read_table(spark, odd_dir, "order_header").select(*ORDER_STATE_COLUMNS)
    changes = read_table(spark, odd_dir, "order_header_changes")
    history_df = versions.build_revision_history(
        orders.drop("revision_number"), changes, max_window_rows
    )
    assert_matches_sql(history_df, ORDER_REVISION_HISTORY_SQL, odd_dir)


def test_cut_points_are_exact_with_low_sketch_accuracy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 10)
    df = spark.range(1_001, numPartitions=4).selectExpr(
        "id * 10 % 1001 AS spread", "if(id < 700, 1, id) AS tied"
    )
    cut_points = quantiles.exact_cut_points(df, ["spread", "tied"], shares=5)
    assert cut_points == {"spread": [199, 399, 599, 799], "tied": [1, 1, 1, 799]}
