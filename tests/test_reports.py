"""Tests for report exports and value formatting in the HTML summary page."""

import csv
import json
from decimal import ROUND_HALF_EVEN, Decimal
from pathlib import Path

import pytest

from salesloom.functions.display import format_for_display
from salesloom.jobs import etl, reports
from salesloom.plans.categories import SALES_BY_CATEGORY_YEAR_SQL
from salesloom.plans.loads import sales_report_run
from salesloom.plans.products import TOP_PRODUCTS_SQL
from salesloom.plans.revenue import SALES_BY_YEAR_SQL
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_catalogue, lines, order, tables

EXCERPT_QUERIES = {
    "sales_by_year": f"{SALES_BY_YEAR_SQL} ORDER BY 1 NULLS FIRST LIMIT 10",
    "top_products": f"FROM ({TOP_PRODUCTS_SQL}) ORDER BY 3 DESC, 1 NULLS FIRST, 2 LIMIT 20",
    "sales_by_category_year": (
        f"{SALES_BY_CATEGORY_YEAR_SQL} ORDER BY 1 NULLS FIRST, 2, 4 DESC, 3 LIMIT 30"
    ),
}


def format_report_value(column, value):
    if value is None:
        return ""
    if isinstance(value, str) or column == "year":
        return str(value)
    if isinstance(value, int):
        return f"{value:,}"
    rounded = Decimal(f"{value:.9f}").quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    return f"{rounded:z,}" if column == "avg_order_value" else f"${rounded:z,}"


def test_report_cells_match_first_rows_of_each_table(spark, data_dir):
    expected = []
    for section, sql in EXCERPT_QUERIES.items():
        columns, rows = run_sql(sql, data_dir)
        for row_number, row in enumerate(rows, start=1):
            for (column, _), value in zip(columns, row, strict=True):
                expected.append(
                    (section, row_number, column, format_report_value(column, value))
                )
    assert_same_rows(sales_report_run(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("expression", "text"),
    [
        ("1234.5 AS total_revenue", "$1,234.50"),
        ("-7D AS avg_unit_price", "$-7.00"),
        ("0.125 AS avg_line_total", "$0.12"),
        ("2.675D AS avg_order_value", "2.68"),
        ("-0.001D AS avg_order_value", "0.00"),
        ("1234567L AS total_quantity", "1,234,567"),
        ("2013 AS year", "2013"),
        ("double(NULL) AS total_revenue", ""),
    ],
)
def test_format_for_display(spark, expression, text):
    df = spark.sql(f"SELECT {expression}")
    assert df.select(format_for_display(df.schema[0])).first()[0] == text


def test_exports_are_single_sorted_files_and_html_is_escaped(spark, lake):
    sales_tables = tables(
        spark,
        order_header=[order(1, "2013-01-01", 1, 1_500)],
        order_detail=lines(*[(1, product_id, product_id) for product_id in range(60)]),
        **make_catalogue(**{"<R&D>": range(60)}),
    )
    etl.load(spark, etl.transform(sales_tables), lake)
    html = Path(reports.run_reports(spark, lake).page_path).read_text()

    (csv_path,) = Path(lake.reports.root).glob("top_products_*.csv/part-*")
    (json_path,) = Path(lake.reports.root).glob("top_products_*.json/part-*")
    expected_names = [f"Product {product_id}" for product_id in range(59, 9, -1)]
    for records in (
        csv.DictReader(csv_path.read_text().splitlines()),
        map(json.loads, json_path.read_text().splitlines()),
    ):
        assert [record["product_name"] for record in records] == expected_names
    assert "$1,500.00" in html
    assert "&lt;R&amp;D&gt;" in html and "<R&D>" not in html
