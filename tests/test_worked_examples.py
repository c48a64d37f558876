"""Hand-calculated test cases for business rules that are easy to get wrong."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from salesloom.operators import (
    categories,
    customers,
    hierarchy,
    inventory,
    line_sums,
    orders,
    products,
    revenue,
    rfm,
)
from salesloom.operators.lines import filter_classified, sales_view
from tests.comparing import assert_same_rows
from tests.rows import make_catalogue, make_df, lines, order, tables


def header(spark, *rows):
    return make_df(spark, "order_header", rows)


def test_sales_by_month_groups_lines_by_order_month_and_category(spark):
    sales = tables(
        spark,
        order_header=[order(1, "2011-05-31 23:59:59")],
        order_detail=lines((1, 7, "1899.50", 1), (1, 7, None, 2), (404, 7, 5, 1)),
        **make_catalogue(Boats=[7]),
    )
    assert categories.sales_by_month(sales).collect() == [
        ("2011", 5, "Boats", Decimal("1899.50"), 2, 1899.5, 3)
    ]


def test_unclassified_lines_are_kept_by_sales_view_and_dropped_by_filter_classified(
    spark,
):
    sales = tables(
        spark,
        order_header=[order(1)],
        order_detail=lines((1, 7), (1, 404), (1, None), (None, 7)),
        **make_catalogue(Boats=[7]),
    )
    columns = ("sales_order_detail_id", "category_name")
    assert_same_rows(
        sales_view(sales).select(*columns), [(0, "Boats"), (1, None), (2, None)]
    )
    assert_same_rows(
        filter_classified(sales["order_detail"], sales).select(*columns),
        [(0, "Boats"), (3, "Boats")],
    )


def test_best_sellers_groups_by_name_and_performance_groups_by_id(spark):
    catalogue = make_catalogue(Boats=[1, 2])
    catalogue["product"] = [
        product | {"name": "Kayak"} for product in catalogue["product"]
    ]
    line_rows = lines((1, 1, 10), (1, 1, 20), (1, 2, 10))
    sales = tables(spark, order_header=[order(1)], order_detail=line_rows, **catalogue)

    best_sellers_df = products.best_sellers(
        line_sums.summarize_by_product(sales), sales
    )
    assert best_sellers_df.select(
        "product_name", "total_revenue", "order_count"
    ).collect() == [("Kayak", 40, 3)]
    assert_same_rows(
        products.performance(sales).select(
            "product_id", "order_count", "category_share"
        ),
        [(1, 1, 0.75), (2, 1, 0.25)],
    )


def test_total_threshold_is_exclusive_and_start_date_is_inclusive(spark):
    orders_df = header(
        spark,
        order(1, "2012-12-31 23:59:59.999999", total="10000.0001"),
        order(2, "2013-01-01", total=10_000),
        order(3),
    )
    assert [row[0] for row in orders.filter_total_above(orders_df).collect()] == [1]
    assert [
        row[0]
        for row in orders.filter_placed_since(orders_df, datetime(2013, 1, 1)).collect()
    ] == [2]


def test_monthly_growth_skips_missing_months_and_is_null_after_zero_revenue(spark):
    orders_df = header(
        spark,
        order(1, "2011-11-05", total=0),
        order(2, "2011-12-05", total=-50),
        order(3, "2012-03-05", total=25),
    )
    growth_df = revenue.with_monthly_growth(revenue.monthly(orders_df)).select(
        "month", "mom_growth"
    )
    assert_same_rows(growth_df, [(11, None), (12, None), (3, -150.0)])


def test_headline_metrics_average_over_years_and_exact_metrics_over_orders(spark):
    orders_df = header(
        spark,
        order(1, "2011-01-01", 1, 10),
        order(2, "2012-01-01", 2, 30),
        order(3, "2012-01-01", 3, 50),
    )
    assert revenue.headline_metrics(revenue.yearly_overview(orders_df)).first() == (
        90,
        3,
        2,
        25.0,
    )
    assert revenue.exact_headline_metrics(orders_df).first() == (90, 3, 3, 30.0)


def test_top_spenders_by_year_keeps_ties_and_top_spenders_breaks_ties_by_id(spark):
    totals = [9, 5, 5, 1, None]
    orders_df = header(
        spark, *[order(n, "2013-01-01", n, total) for n, total in enumerate(totals)]
    )
    ranked_df = customers.top_spenders_by_year(orders_df, count=2).select(
        "customer_id", "rank"
    )
    assert_same_rows(ranked_df, [(0, 1), (1, 2), (2, 2)])
    assert [
        row.customer_id for row in customers.top_spenders(orders_df, count=2).collect()
    ] == [0, 1]


def test_cohort_retention_uses_calendar_months(spark):
    orders_df = header(
        spark,
        order(1, "2013-12-31", 1),
        order(2, "2014-01-01", 1),
        order(3, "2013-12-01", 2),
    )
    cohort_month = date(2013, 12, 1)
    assert_same_rows(
        customers.cohort_retention(orders_df),
        [(cohort_month, 0, 2, 2, 1.0, None), (cohort_month, 1, 1, 2, 0.5, None)],
    )


@pytest.mark.parametrize(
    ("totals", "scores"),
    [
        ([5], [1]),
        ([5, 5, 5], [1, 1, 1]),
        ([1, 2], [1, 5]),
        ([1, 2, 2, 4, 5], [1, 2, 2, 4, 5]),
    ],
)
def test_equal_spend_gets_same_monetary_score(spark, totals, scores):
    orders_df = header(
        spark, *[order(n, "2013-01-01", n, total) for n, total in enumerate(totals)]
    )
    assert [row.m_score for row in sorted(rfm.scores(orders_df).collect())] == scores


def test_abc_classes_assigns_next_class_when_prior_cumulative_share_equals_limit(spark):
    line_rows = lines((1, 1, 80), (1, 2, 15), (1, 3, 5), (1, 4, 0))
    sales = tables(
        spark,
        order_header=[order(1)],
        order_detail=line_rows,
        **make_catalogue(Boats=range(5)),
    )
    classes_df = products.abc_classes(sales).select("product_id", "abc_class")
    assert_same_rows(classes_df, [(1, "A"), (2, "B"), (3, "C")])
    with pytest.raises(ValueError, match="limits"):
        products.abc_classes(sales, a_limit=0.9, b_limit=0.8)


def test_revenue_trend_fills_missing_months_with_zero(spark):
    sales = tables(
        spark,
        order_header=[order(1, "2013-12-01"), order(2, "2014-02-01")],
        order_detail=lines((1, 1, 6), (2, 1, 12), (1, 2, 7)),
        **make_catalogue(Boats=[1], Tents=[2]),
    )
    assert_same_rows(
        categories.revenue_trend(sales),
        [("Boats", 3, 3.0, 3.0, 12.0), ("Tents", 1, 0.0, 7.0, 7.0)],
    )


def test_hierarchy_totals_count_distinct_orders_at_each_level(spark):
    sales = tables(
        spark,
        order_header=[order(1, customer=9)],
        order_detail=lines((1, 1), (1, 2), (1, 2)),
        **make_catalogue(Boats=[1, 2]),
    )
    nodes = [
        ("product", 1),
        ("product", 2),
        ("subcategory", 0),
        ("category", 0),
        ("all", None),
    ]
    assert_same_rows(
        hierarchy.totals(sales).select(
            "level", "node_id", "order_count", "unique_customers"
        ),
        [(*node, 1, 1) for node in nodes],
    )


def test_days_of_cover_lookback_window_ends_at_latest_order_date(spark):
    sales = tables(
        spark,
        order_header=[
            order(1, "2014-12-31 18:00"),
            order(2, "2014-01-01"),
            order(3, "2013-12-31"),
        ],
        order_detail=lines((1, 1, 0, 2), (2, 1, 0, 3), (3, 1, 0, 100)),
        product_inventory=[{"product_id": 1, "location_id": 1, "quantity": 10}],
        **make_catalogue(Boats=[1, 2]),
    )
    cover_df = inventory.days_of_cover(sales).drop("product_name")
    assert_same_rows(cover_df, [(1, 10, 5, 730.0), (2, 0, 0, None)])
