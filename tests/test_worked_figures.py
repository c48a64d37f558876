"""Hand-calculated test cases for the change analyses, covering nulls, ties and boundary values."""

from datetime import date, datetime

from salesloom.operators import (
    categories,
    customers,
    inventory,
    products,
    quality,
    reconciliation,
    revenue,
    rfm,
    versions,
)
from tests.comparing import assert_same_rows
from tests.rows import make_catalogue, change, make_df, lines, order, tables


def header(spark, *rows):
    return make_df(spark, "order_header", rows)


def extracts(spark, *rows):
    return make_df(spark, "order_header_changes", rows)


def make_catalogue_with_costs(costs):
    """Build a catalogue from a mapping of product ID to standard cost.

    Product IDs below 9 belong to the Boats category; all others are uncategorized.
    """
    product_rows = [
        {
            "product_id": product_id,
            "standard_cost": cost,
            "product_subcategory_id": 0 if product_id < 9 else None,
        }
        for product_id, cost in costs.items()
    ]
    return make_catalogue(Boats=[]) | {"product": product_rows}


def test_revenue_bridge_breaks_down_yearly_revenue_into_components(spark):
    sales = tables(
        spark,
        order_header=[
            order(1, "2013-12-31 23:59:59", total=120, tax_amt=8, freight=2),
            order(2, "2014-01-01", total=None),
            order(3, total=-5),
        ],
        order_detail=lines(
            (1, 7, 60), (1, 404, 30), (1, None, 9), (2, 7, 4), (404, 7, 1_000)
        ),
        **make_catalogue(Boats=[7]),
    )
    assert_same_rows(
        reconciliation.revenue_bridge(sales),
        [
            (2013, 120, 60, 39, 8, 2, 11),
            (2014, 0, 4, 0, 0, 0, -4),
            (None, -5, 0, 0, 0, 0, -5),
        ],
    )


def test_only_months_with_net_change_are_restated(spark):
    stored_df = header(
        spark,
        order(1, "2013-01-31", total=10, modified_date="2015-01-01"),
        order(2, "2013-03-01", total=20, modified_date="2015-01-09"),
        order(3, "2013-04-01", total=30),
    )
    changes_df = extracts(
        spark,
        *[change(1, "2015-01-01", "2015-01-02", date="2013-02-01", total=11)] * 2,
        change(2, "2015-01-08", "2015-01-10", date="2013-03-01", total=99),
        change(3, "2015-01-01", "2015-01-02", date="2013-04-30", total=30),
        change(4, "2015-01-01", "2015-01-02"),
    )
    assert_same_rows(
        reconciliation.find_restated_months(stored_df, changes_df),
        [(2013, 1, -1, -10), (2013, 2, 1, 11), (None, None, 1, 0)],
    )


def test_duplicate_entries_match_on_order_product_and_amounts(spark):
    line_rows = lines(
        *[(1, 7, 5, 1)] * 3, (1, 7, 5, 2), (2, 7, 5, 1), *[(2, None), (None, 7)] * 2
    )
    assert_same_rows(
        reconciliation.find_duplicate_entries(
            make_df(spark, "order_detail", line_rows)
        ),
        [(1, 7, 1, None, 5, 0, 3, 10), (2, None, None, None, None, 5, 2, None)],
    )


def test_snapshot_includes_changes_at_exact_as_of_timestamp(spark):
    stored_df = header(
        spark, order(1), order(2, total=20), order(3, modified_date="2015-03-01")
    )
    changes_df = extracts(
        spark,
        change(1, "2015-02-01", "2015-02-02", total=11),
        change(1, "2015-02-01", "2015-02-09", total=12),
        change(2, "2015-02-01 00:00:00.000001", "2015-02-02", total=21),
    )
    snapshot_df = versions.snapshot_as_of(stored_df, changes_df, datetime(2015, 2, 1))
    assert_same_rows(
        snapshot_df.select("sales_order_id", "total_due"), [(1, 12), (2, 20)]
    )


def test_audit_load_classifies_stale_missed_updated_and_inserted_orders(spark):
    stored_df = header(
        spark, *[order(n, modified_date="2015-01-05") for n in (1, 2)], order(3)
    )
    changes_df = extracts(
        spark,
        change(1, "2015-01-04", "2015-01-06"),
        *[
            change(2, modified_date, "2015-01-06")
            for modified_date in ("2015-01-02", "2015-01-05", "2015-01-05")
        ],
        change(3, "2015-01-01", "2015-01-06"),
        change(4, "2015-01-02", "2015-01-06"),
    )
    jan_dates = [datetime(2015, 1, day or 1) for day in range(6)]
    assert_same_rows(
        versions.audit_load(stored_df, changes_df, jan_dates[1]),
        [
            (1, "stale", jan_dates[5], jan_dates[4], 1),
            (2, "update", jan_dates[5], jan_dates[5], 2),
            (3, "missed", None, jan_dates[1], 1),
            (4, "insert", None, jan_dates[2], 1),
        ],
    )


def test_quality_report_assigns_severity_to_range_orphan_and_empty_table_checks(spark):
    sales = tables(
        spark,
        order_header=[order(1, total=0), *[order(2, total=-1)] * 2],
        order_detail=lines((1, None, 0, 1), (404, 7, None, 0), (None, None, -1, None)),
    )
    report_df = quality.build_report(sales, ["order_header", "order_detail", "product"])
    assert_same_rows(
        report_df.filter("violations > 0 AND check_name != 'nulls'"),
        [
            ("order_header", "duplicate_rows", "*", 1, "warning"),
            ("order_header", "negative", "total_due", 2, "warning"),
            ("order_header", "out_of_range", "total_due", 2, "warning"),
            ("order_header", "orphans", "sales_order_id", 2, "warning"),
            ("order_detail", "out_of_range", "order_qty", 1, "warning"),
            ("order_detail", "out_of_range", "line_total", 1, "warning"),
            ("order_detail", "orphans", "sales_order_id", 1, "warning"),
            ("order_detail", "orphans", "product_id", 1, "warning"),
            ("product", "empty", "*", 1, "error"),
        ],
    )


def test_margins_exclude_lines_with_null_amount_quantity_or_cost(spark):
    sales = tables(
        spark,
        order_header=[order(1, "2013-01-01"), order(2)],
        order_detail=lines(
            (1, 7, 40, 2), (1, 7, None, 9), (1, 7, 9), (2, 7, 0, 1), (1, 8, 5, 1)
        ),
        **make_catalogue_with_costs({7: 15, 8: None}),
    )
    assert_same_rows(
        products.margin_by_year(sales),
        [
            (7, 2013, 40, 30, 10, 25.0, 2),
            (7, None, 0, 15, -15, None, 0),
            (8, 2013, None, None, None, None, 1),
        ],
    )


def test_tied_salespeople_share_rank_and_growth_is_null_after_missing_year(spark):
    sales_rows = [
        (1, 2011, 10),
        (1, 2012, 15),
        (1, 2014, 5),
        (2, 2011, 0),
        (2, 2012, 15),
    ]
    sales_rows += [(3, 2012, None), (None, 2012, 99)]
    order_rows = [
        order(0, f"{year}-12-31", total=total, sales_person_id=n)
        for n, year, total in sales_rows
    ]
    assert_same_rows(
        revenue.salesperson_yearly_revenue(header(spark, *order_rows)),
        [
            (1, 2011, 10, 1, 1, None, None),
            (1, 2012, 15, 1, 1, 10, 50.0),
            (1, 2014, 5, 1, 1, None, None),
            (2, 2011, 0, 1, 2, None, None),
            (2, 2012, 15, 1, 1, 0, None),
            (3, 2012, None, 1, 3, None, None),
        ],
    )


def test_revenue_deciles_assigns_four_customers_to_distinct_deciles_despite_ties(spark):
    spend_rows = [(1, 30), (2, 10), (2, 20), (3, None), (4, -10), (None, 500)]
    order_rows = [
        order(n, customer=customer, total=total)
        for n, (customer, total) in enumerate(spend_rows)
    ]
    assert_same_rows(
        customers.revenue_deciles(header(spark, *order_rows)),
        [
            (1, 1, 30, 30, 30, 0.6),
            (3, 1, 30, 30, 30, 0.6),
            (6, 1, 0, 0, 0, 0.0),
            (8, 1, -10, -10, -10, -0.2),
        ],
    )


def test_segment_migration_treats_first_order_at_start_as_new_and_excludes_order_at_end(
    spark,
):
    orders_df = header(
        spark,
        order(1, "2013-01-01", 1, 10),
        *[order(n, "2013-12-31", 2, 20) for n in (2, 3)],
        order(4, "2014-01-01", 3, None),
        *[order(n, "2014-06-01", 1, 50) for n in (5, 6)],
        order(7, "2015-01-01", 2, 900),
        order(8, "2014-02-01", None, 900),
    )
    assert_same_rows(
        rfm.segment_migration(orders_df, datetime(2014, 1, 1), datetime(2015, 1, 1)),
        [("lapsed", "loyal", 1), ("loyal", "at_risk", 1), ("new", "promising", 1)],
    )


def test_inventory_value_requires_non_null_quantity_and_cost(spark):
    inventory_rows = [(7, 1, 3), (8, 1, 0), (9, 1, -2), (404, 1, 5), (7, 2, None)]
    columns = ("product_id", "location_id", "quantity")
    sales = tables(
        spark,
        product_inventory=[
            dict(zip(columns, row, strict=True)) for row in inventory_rows
        ],
        **make_catalogue_with_costs({7: 10, 8: None, 9: 4}),
    )
    assert_same_rows(
        inventory.value(sales),
        [
            (1, "Boats", 2, 1, 3, 30),
            (1, None, 2, 1, 3, -8),
            (2, "Boats", 1, 0, None, None),
        ],
    )


def test_price_volume_and_assortment_effects_sum_to_revenue_change(spark):
    sales = tables(
        spark,
        order_header=[
            order(1, "2011-12-31"),
            order(2, "2012-01-01"),
            order(3, "2014-01-01"),
        ],
        order_detail=lines(
            *[(1, 7, 100, 10), (2, 7, 180, 15), (2, 7, 999, None), (3, 7, 1, 1)],
            *[(1, 8, 30, 3), (2, 8, -5, 0), (2, 9, 12, 1)],
        ),
        **make_catalogue(Boats=[7, 8, 9]),
    )
    assert_same_rows(
        categories.price_and_volume_effects(sales),
        [("Boats", 2012, 187, 130, 50.0, 30.0, -23)],
    )


def test_rolling_metrics_count_distinct_active_customers_within_window(spark):
    orders_df = header(
        spark,
        order(1, "2013-12-30 23:59:59", 1, 10),
        order(2, "2013-12-31", 1, None),
        order(3, "2013-12-31", None, -4),
        order(4, "2014-01-03", 2, 7),
        order(5, None, 3, 99),
    )
    assert_same_rows(
        revenue.daily_rolling_metrics(orders_df, window_days=2),
        [
            (date(2013, 12, 30), 1, 10, 10, 1),
            (date(2013, 12, 31), 2, -4, 6, 1),
            (date(2014, 1, 1), 0, 0, -4, 1),
            (date(2014, 1, 2), 0, 0, 0, 0),
            (date(2014, 1, 3), 1, 7, 7, 1),
        ],
    )
