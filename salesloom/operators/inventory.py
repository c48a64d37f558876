"""Inventory metrics: days of cover and stock valuation at standard cost."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators import line_sums
from salesloom.operators.lines import join_catalogue
from salesloom.operators.orders import filter_placed_since
from salesloom.sources.tables import SalesTables


def days_of_cover(tables: SalesTables, period_days: int = 365) -> DataFrame:
    """Compute how many days each product's stock will last at its recent sales rate.

    The period ends on the latest order date rather than today, so reruns are reproducible. Cover
    is null for products without positive net sales in the period.
    """
    orders = tables["order_header"]
    end_date = orders.agg(F.to_date(F.max("order_date"))).first()[0] or date.min
    start_ordinal = max(end_date.toordinal() - period_days + 1, 1)
    recent_orders = filter_placed_since(orders, datetime.fromordinal(start_ordinal))
    sales = line_sums.summarize_by_product(
        tables.replacing(order_header=recent_orders)
    ).selectExpr("product_id", "quantity AS units_sold")
    stock = (
        tables["product_inventory"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("on_hand"))
    )
    cover_days = F.when(
        F.col("units_sold") > 0, period_days * F.col("on_hand") / F.col("units_sold")
    )
    return (
        tables["product"]
        .selectExpr("product_id", "name AS product_name")
        .join(stock, "product_id", "left")
        .join(sales, "product_id", "left")
        .fillna(0, ["on_hand", "units_sold"])
        .withColumn("days_of_cover", cover_days)
    )


def value(tables: SalesTables) -> DataFrame:
    """Return stock units and standard cost per location and category (null if unclassified)."""
    stock = join_catalogue(tables["product_inventory"], tables)
    stock_value = F.col("quantity") * F.col("standard_cost")
    return stock.groupBy("location_id", "category_name").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("quantity") <= 0).alias("out_of_stock"),
        F.sum("quantity").alias("on_hand"),
        F.sum(stock_value).cast("decimal(38,4)").alias("stock_value"),
    )
