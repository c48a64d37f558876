"""Customer spend and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.amounts import mean, safe_divide, sum_or_zero
from salesloom.functions.periods import month_index, order_year
from salesloom.operators.hot_keys import HOT_ROWS
from salesloom.operators.orders import filter_attributable
from salesloom.operators.sequences import (
    SequenceColumns,
    add_sequence_columns,
    add_sequence_columns_per_key,
)
from salesloom.schemas import MONEY_SUM
from salesloom.scratch import materialize


def top_spenders(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by spend. Orders with a null customer id rank as one customer."""
    return (
        orders.groupBy("customer_id")
        .agg(F.sum("total_due").alias("total_spent"), F.count("*").alias("order_count"))
        .orderBy(F.desc_nulls_last("total_spent"), "customer_id")
        .limit(count)
    )


def top_spenders_by_year(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by revenue for each year. Ties share a rank and are all kept.

    Spark applies the rank limit within each partition before shuffling by year.
    """
    rank_window = Window.partitionBy("year").orderBy(F.desc_nulls_last("total_revenue"))
    return (
        orders.groupBy(order_year(), "customer_id")
        .agg(F.sum("total_due").alias("total_revenue"))
        .withColumn("rank", F.rank().over(rank_window))
        .filter(F.col("rank") <= count)
    )


def spend_by_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count and spend per known customer, with zeros for those without orders."""
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("total_due").alias("total_spent"),
        mean("total_due").alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        customers.select("customer_id", "person_id", "store_id")
        .join(totals, "customer_id", "left")
        .fillna(0, ["order_count", "total_spent"])
    )


def buyer_histories(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count, spend, and first and last order date per known customer with orders."""
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("total_due").alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return customers.select("customer_id", "store_id").join(totals, "customer_id")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month.

    Orders are first aggregated per customer and month, so the partitions of both windows hold at
    most one row per month.
    """
    customer_months = (
        filter_attributable(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_due").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    activity = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "total_revenue",
    )


def order_gaps(orders: DataFrame, max_window_rows: int = HOT_ROWS) -> DataFrame:
    """Return each order's per-customer row number, days since the prior order and running spend.

    Customers with more than `max_window_rows` orders are split across tasks to avoid skew.
    """
    history = add_sequence_columns_per_key(
        filter_attributable(orders).select(
            "sales_order_id", "customer_id", "order_date", "total_due"
        ),
        key="customer_id",
        order_by=["order_date", "sales_order_id"],
        add=SequenceColumns(
            position="order_no",
            running_sums={"spent_so_far": "total_due"},
            previous={"previous_date": "order_date"},
        ),
        max_window_rows=max_window_rows,
    )
    return history.select(
        "sales_order_id",
        "customer_id",
        "order_date",
        "order_no",
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        F.col("spent_so_far").cast(MONEY_SUM),
    )


def revenue_deciles(orders: DataFrame) -> DataFrame:
    """Bucket customers into deciles by descending spend and aggregate revenue per decile."""
    customer_spend = materialize(
        orders.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(sum_or_zero("total_due").alias("spent"))
    )
    ranked = add_sequence_columns(
        customer_spend,
        [F.desc("spent"), "customer_id"],
        SequenceColumns(position="position"),
    )
    deciles = (
        ranked.withColumn("population", customer_spend.agg(F.count("*")).scalar())
        .groupBy(F.expr("int(1 + 10 * (position - 1) DIV population) AS decile"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("spent").cast(MONEY_SUM).alias("total_revenue"),
            F.min("spent").alias("min_spent"),
            F.max("spent").alias("max_spent"),
        )
    )
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    return deciles.withColumn(
        "revenue_share", safe_divide(F.col("total_revenue"), grand_total)
    )
