"""Queries that select, filter and rank orders."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import orders
from salesloom.sources.tables import SalesTables, read_table

_ORDER_LIST_COLUMNS = ("sales_order_id", "order_date", "customer_id", "total_due")


def order_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's ID, date and total, pruning all other columns from the scan."""
    return read_table(spark, data_dir, "order_header").select(
        "sales_order_id", "order_date", "total_due"
    )


ORDER_PROJECTION_SQL = "SELECT sales_order_id, order_date, total_due FROM order_header"


def orders_with_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its calendar year and month."""
    orders_df = orders.with_year_month(read_table(spark, data_dir, "order_header"))
    return orders_df.select(
        "sales_order_id", "order_date", "year", "month", "total_due"
    )


ORDERS_WITH_YEAR_MONTH_SQL = """
SELECT sales_order_id, order_date, year(order_date)::INT AS year, month(order_date)::INT AS month,
       total_due
FROM order_header
"""


def high_value_orders(
    spark: SparkSession, data_dir: str, threshold: Decimal = orders.HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return orders whose total exceeds `threshold`."""
    return orders.filter_total_above(
        read_table(spark, data_dir, "order_header"), threshold
    ).select(*_ORDER_LIST_COLUMNS)


HIGH_VALUE_ORDERS_SQL = """
SELECT sales_order_id, order_date, customer_id, total_due FROM order_header WHERE total_due > 10000
"""


def orders_since(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2013, 1, 1)
) -> DataFrame:
    """Return orders placed at or after `start`."""
    return orders.filter_placed_since(
        read_table(spark, data_dir, "order_header"), start
    ).select(*_ORDER_LIST_COLUMNS)


ORDERS_SINCE_SQL = """
SELECT sales_order_id, order_date, customer_id, total_due
FROM order_header WHERE order_date >= TIMESTAMP '2013-01-01'
"""


def first_orders(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first `rows` orders by ID as a deterministic preview."""
    return orders.preview(
        read_table(spark, data_dir, "order_header").select(*_ORDER_LIST_COLUMNS), rows
    )


FIRST_ORDERS_SQL = """
SELECT sales_order_id, order_date, customer_id, total_due
FROM order_header ORDER BY sales_order_id LIMIT 10
"""


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join orders to customers to add the person and store IDs."""
    tables = SalesTables.in_folder(spark, data_dir)
    return orders.join_customers(
        tables["order_header"], tables["sales_customer"]
    ).select(
        "sales_order_id",
        "order_date",
        "total_due",
        "customer_id",
        "person_id",
        "store_id",
    )


ORDERS_WITH_CUSTOMER_SQL = """
SELECT sales_order_id, order_date, total_due, customer_id, person_id, store_id
FROM order_header JOIN sales_customer USING (customer_id)
"""


def orders_ranked_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders within each year by descending total."""
    return orders.rank_within_year(read_table(spark, data_dir, "order_header"))


ORDERS_RANKED_IN_YEAR_SQL = """
SELECT sales_order_id, order_date, total_due, year(order_date)::INT AS year,
       row_number() OVER (
           PARTITION BY year(order_date) ORDER BY total_due DESC NULLS LAST, sales_order_id
       ) AS rank
FROM order_header
"""
