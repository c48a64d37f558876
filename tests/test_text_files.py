"""Tests for lossless CSV and JSON round trips and strict parsing of external exports.

The malformed lines and edge-case strings here are synthetic test data.
"""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from salesloom import schemas
from salesloom.jobs.reports import REPORT_FORMATS
from salesloom.operators import csv_exports
from salesloom.sources.text_files import read_lines
from tests.comparing import assert_same_rows
from tests.odd_tables import TEXTS
from tests.rows import make_order_csv_line, make_df, order

SHORT_TEXTS = [
    "".join(chars) for chars in product(["", *'a,"\\ \t\r\n#\0\ufeff'], repeat=3)
]


def export(spark, *csv_lines):
    numbered_lines = enumerate(csv_lines)
    rows = [
        {"line_id": n, "file_name": "orders.csv", "line_text": text}
        for n, text in numbered_lines
    ]
    return make_df(spark, "order_header_csv", rows)


@pytest.mark.parametrize("file_format", REPORT_FORMATS)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.none() | st.text(), min_size=20),
    total=st.decimals("-999999999999999.9999", "999999999999999.9999", places=4),
    timestamp=st.datetimes(),
)
@example(
    texts=[*TEXTS, *SHORT_TEXTS],
    total=Decimal("0.0001"),
    timestamp=datetime(2013, 3, 31, 2, 30),
)
def test_file_round_trip_is_lossless(
    spark, tmp_path_factory, file_format, texts, total, timestamp
):
    rows = [
        order(n, timestamp, total=total, order_comment=text)
        for n, text in enumerate(texts)
    ]
    orders_df = make_df(spark, "order_header", rows).selectExpr(
        "order_comment AS leading",
        "order_date",
        "total_due",
        "order_comment AS trailing",
    )
    write, read = REPORT_FORMATS[file_format]
    path = str(tmp_path_factory.mktemp("export") / "files")
    write(orders_df, path)
    assert_same_rows(read(spark, path, orders_df.schema), orders_df)


def test_line_outcome_is_first_validation_error(spark):
    expected_outcomes = {
        make_order_csv_line(): "loaded",
        make_order_csv_line(customer_id=""): "loaded",
        make_order_csv_line(status="not checked"): "loaded",
        make_order_csv_line() + ",": "bad_shape",
        make_order_csv_line()[:20]: "bad_shape",
        make_order_csv_line(sales_order_id="x", order_comment='6" oar'): "bad_shape",
        "\t": "bad_shape",
        make_order_csv_line(sales_order_id=" 1"): "bad_id",
        make_order_csv_line(customer_id="9" * 19, order_date=""): "bad_id",
        make_order_csv_line(
            order_date="2013-02-29 00:00:00.000", total_due=""
        ): "bad_date",
        make_order_csv_line(order_date="2013-02-28"): "bad_date",
        make_order_csv_line(total_due="1e3"): "bad_total",
        make_order_csv_line(total_due="1.00001"): "bad_total",
    }
    ignored_lines = ["", "  ", ",".join(schemas.ORDER_HEADER.names)]
    parsed_df = csv_exports.parse_orders(
        export(spark, *expected_outcomes, *ignored_lines)
    )
    assert_same_rows(
        parsed_df.select("line_text", "outcome"), expected_outcomes.items()
    )


def test_csv_totals_include_duplicates_and_count_dropped_lines(spark, tmp_path):
    header = ",".join(schemas.ORDER_HEADER.names)
    prior_year_line = make_order_csv_line(
        sales_order_id="?", order_date="2012-12-31 23:59:59.999", total_due="-5"
    )
    (tmp_path / "a.csv").write_text(
        "\n".join([header, make_order_csv_line(), make_order_csv_line(), "noise", ""])
    )
    (tmp_path / "b.csv").write_text(
        "\r\n".join([header, prior_year_line, "", make_order_csv_line(total_due="x")])
    )
    lines_df = read_lines(spark.read, str(tmp_path))
    assert csv_exports.compare_year_to_total(lines_df, 2013).first() == (
        2,
        20,
        3,
        15,
        5.0,
        2,
    )
    assert sorted(csv_exports.revenue_by_year(lines_df).collect()) == [
        (2012, -5, 1),
        (2013, 20, 2),
    ]


def test_product_units_joins_on_numeric_ids_and_deduplicates_products(spark):
    line_rows = [
        ("2", "7"),
        ("2", "007"),
        ("-1", "8"),
        ("many", "7"),
        ("100000", "7"),
        ("5", "404"),
    ]
    product_rows = [
        ("7", '"Oar, long"'),
        ("7", '"Oar, long"'),
        ("7", "Paddle"),
        ("8", ""),
        ("9", "Tent"),
    ]
    units_df = csv_exports.product_units(
        export(
            spark,
            *[
                f"1,1,,{quantity},{product_id},,,,"
                for quantity, product_id in line_rows
            ],
        ),
        export(
            spark, *[f"{product_id},{name},,,,," for product_id, name in product_rows]
        ),
    )
    assert_same_rows(units_df, [("Oar, long", 4), ("Paddle", 4), (None, -1)])
