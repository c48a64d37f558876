"""Test that approximate aggregates stay within their error bounds and other columns are exact."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from salesloom.operators.estimates import (
    monthly_customer_sketches,
    estimate_order_value_quantiles,
    unique_customers,
)
from salesloom.plans import estimates
from salesloom.plans.customers import ATTRIBUTABLE_ORDERS_SQL
from salesloom.plans.lines import ORDER_LINES_SQL
from salesloom.plans.segments import RFM_SCORES_SQL
from tests.comparing import assert_matches_sql, run_sql
from tests.rows import make_df, order


def assert_last_column_approx_equal(actual_df, sql, data_dir):
    expected = {row[:-1]: row[-1] for row in run_sql(sql, data_dir)[1]}
    rows = actual_df.collect()
    assert len(rows) == len(expected)
    assert {row[:-1]: row[-1] for row in rows} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_unique_customers_per_period(spark, data_dir):
    expected_sql = f"""
        SELECT CASE grouping(y, m) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END, y, m,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, year(order_date) y, month(order_date) m FROM ({ATTRIBUTABLE_ORDERS_SQL}))
        GROUP BY ROLLUP (y, m) HAVING count(*) > 0
    """
    assert_last_column_approx_equal(
        estimates.approx_unique_customers(spark, data_dir), expected_sql, data_dir
    )


def test_high_cardinality_sketches_stay_small_and_merge_without_double_counting(spark):
    orders = spark.range(600_000).selectExpr(
        "id % 200003 AS customer_id",
        "make_timestamp_ntz(2014, 1 + id % 4, 1, 0, 0, 0) AS order_date",
    )
    sketches = monthly_customer_sketches(orders)
    assert max(len(row.customers) for row in sketches.collect()) < 20_000
    overall = unique_customers(sketches).filter("level = 'all'").first()
    assert overall.unique_customers == pytest.approx(200_003, rel=0.03)


def test_product_reach(spark, data_dir):
    expected_sql = f"""
        SELECT product_id, count(*), count(DISTINCT customer_id)
        FROM ({ORDER_LINES_SQL}) WHERE product_id IS NOT NULL GROUP BY 1
    """
    assert_last_column_approx_equal(
        estimates.approx_product_reach(spark, data_dir), expected_sql, data_dir
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    totals_by_year_sql = """
        SELECT year(order_date), list(total_due ORDER BY total_due)
        FROM order_header WHERE total_due IS NOT NULL GROUP BY 1
    """
    totals = dict(run_sql(totals_by_year_sql, data_dir)[1])
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert (
        len({(row.year, row.percent) for row in rows}) == len(rows) == 5 * len(totals)
    )
    for year, percent, count, value in rows:
        min_rank = bisect_left(totals[year], value) + 1
        max_rank = bisect_right(totals[year], value)
        tolerance = 0.001 * count + 1
        assert count == len(totals[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_quantiles_preserve_decimal_precision(spark):
    totals = [
        Decimal("-999999999999999.9999"),
        Decimal("0.0001"),
        Decimal("123456789012345.6789"),
    ]
    orders = make_df(
        spark, "order_header", [order(n, total=t) for n, t in enumerate(totals)]
    )
    rows = sorted(
        estimate_order_value_quantiles(orders, percents=[10, 50, 90]).collect()
    )
    assert [row.order_value for row in rows] == totals


def test_approx_rfm_scores_are_within_tolerance(spark, data_dir):
    scores_df = estimates.approx_rfm_scores(spark, data_dir)
    metrics_sql = (
        f"SELECT customer_id, recency, frequency, monetary FROM ({RFM_SCORES_SQL})"
    )
    assert_matches_sql(scores_df.select(scores_df.columns[:4]), metrics_sql, data_dir)

    rows = scores_df.collect()
    tolerance = 0.01 * len(rows) + 2

    def rank_to_score(rank):
        return min(5, 1 + 5 * rank // (len(rows) - 1))

    for metric, sign in (("recency", -1), ("frequency", 1), ("monetary", 1)):
        values = sorted(sign * row[metric] for row in rows)
        for row in rows:
            rank = bisect_left(values, sign * row[metric])
            assert (
                rank_to_score(rank - tolerance)
                <= row[f"{metric[0]}_score"]
                <= rank_to_score(rank + tolerance)
            )
