"""Filter, preview and rank orders."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.periods import order_month, order_year, timestamp_ntz_literal
from salesloom.operators.hot_keys import join_many_to_one
from salesloom.operators.sequences import SequenceColumns, add_sequence_columns

HIGH_VALUE_THRESHOLD = Decimal(10_000)


def with_year_month(orders: DataFrame) -> DataFrame:
    """Add the calendar year and month of the order date, null for undated orders."""
    return orders.select("*", order_year(), order_month())


def filter_total_above(
    orders: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Keep orders whose total is strictly greater than `threshold`."""
    return orders.filter(F.col("total_due") > threshold)


def filter_placed_since(orders: DataFrame, start: datetime) -> DataFrame:
    """Keep orders dated at or after `start`. Comparing the raw column allows predicate pushdown."""
    return orders.filter(F.col("order_date") >= timestamp_ntz_literal(start))


def filter_placed_before(orders: DataFrame, end: datetime) -> DataFrame:
    """Keep orders dated strictly before `end`."""
    return orders.filter(F.col("order_date") < timestamp_ntz_literal(end))


def filter_attributable(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null customer id and order date."""
    return orders.filter(F.isnotnull("customer_id") & F.isnotnull("order_date"))


def preview(orders: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the orders with the smallest ids, which is deterministic, unlike a bare limit."""
    return orders.orderBy("sales_order_id").limit(num_rows)


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's person and store ids, dropping orders without a matching customer."""
    customer_lookup = customers.select("customer_id", "person_id", "store_id")
    return join_many_to_one(orders, customer_lookup, "customer_id")


def rank_within_year(orders: DataFrame) -> DataFrame:
    """Rank each year's orders by descending total, with nulls last and ties broken by order id."""
    return add_sequence_columns(
        orders.select("sales_order_id", "order_date", "total_due", order_year()),
        order_by=[F.desc_nulls_last("total_due"), "sales_order_id"],
        add=SequenceColumns(position="rank"),
        group_by=["year"],
    )
