"""Queries that enrich order lines with order and product attributes."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs.sales_view import publish_sales_view
from salesloom.operators import lines
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables

ORDER_LINE_COLUMNS = (
    "sales_order_detail_id",
    "sales_order_id",
    "product_id",
    "order_qty",
    "line_total",
    "order_date",
    "customer_id",
)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join order lines to their headers to add the order date and customer."""
    return lines.order_lines(SalesTables.in_folder(spark, data_dir)).select(
        *ORDER_LINE_COLUMNS
    )


ORDER_LINES_SQL = """
SELECT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total, order_date,
       customer_id
FROM order_detail JOIN order_header USING (sales_order_id)
"""


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join order lines to their headers, then left-join product, subcategory and category."""
    return lines.sales_view(SalesTables.in_folder(spark, data_dir))


SALES_VIEW_SQL = """
SELECT d.sales_order_detail_id, d.sales_order_id, h.order_date, h.customer_id, d.product_id,
       p.name AS product_name, s.name AS subcategory_name, c.name AS category_name,
       d.order_qty, d.unit_price, d.line_total
FROM order_detail d
JOIN order_header h USING (sales_order_id)
LEFT JOIN product p USING (product_id)
LEFT JOIN product_subcategory s USING (product_subcategory_id)
LEFT JOIN product_category c USING (product_category_id)
"""


def categorized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that match a product, subcategory and category, even without an order header."""
    tables = SalesTables.in_folder(spark, data_dir)
    return lines.filter_classified(tables["order_detail"], tables).select(
        "sales_order_detail_id",
        "sales_order_id",
        "product_id",
        *lines.CATALOGUE_NAME_COLUMNS,
        "order_qty",
        "line_total",
    )


CATEGORIZED_LINES_SQL = """
SELECT sales_order_detail_id, sales_order_id, product_id, p.name AS product_name,
       s.name AS subcategory_name, c.name AS category_name, order_qty, line_total
FROM order_detail
JOIN product p USING (product_id)
JOIN product_subcategory s USING (product_subcategory_id)
JOIN product_category c USING (product_category_id)
"""


def verified_sales_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales view and return yearly row counts and revenue before and after the write."""
    return publish_sales_view(
        SalesTables.in_folder(spark, data_dir), Lake.scratch(spark)
    )


VERIFIED_SALES_WRITE_SQL = f"""
SELECT year(order_date)::INT AS year, count(*) AS rows_in, count(*) AS rows_out,
       sum(line_total) AS revenue_in, sum(line_total) AS revenue_out, true AS verified
FROM ({SALES_VIEW_SQL}) GROUP BY 1
"""
