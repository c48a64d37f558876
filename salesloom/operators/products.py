"""Product sales metrics: rankings, performance, margins and ABC classification."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.amounts import mean_from_total, safe_divide
from salesloom.operators import line_sums
from salesloom.operators.lines import (
    filter_named_categories,
    filter_known_products,
    order_lines,
    aggregate_per_order,
    join_catalogue,
)
from salesloom.operators.lookups import broadcast_if_small
from salesloom.operators.sequences import SequenceColumns, add_sequence_columns
from salesloom.schemas import LINE_AMOUNT
from salesloom.scratch import materialize
from salesloom.sources.tables import SalesTables


def best_seller_order() -> list[Column]:
    """Return the sort order for `best_sellers`. Names break ties so the limit is deterministic."""
    return [
        F.desc_nulls_last("total_revenue"),
        F.asc("product_name"),
        F.asc("category_name"),
    ]


def best_sellers(
    product_summaries: DataFrame, tables: SalesTables, count: int = 50
) -> DataFrame:
    """Return the top products by revenue from line summaries that include a product id.

    Products with the same name and category name are merged, and `order_count` counts lines.
    In contrast, `performance` groups by product id and counts distinct orders.
    """
    return (
        filter_named_categories(product_summaries, tables)
        .groupBy("product_name", "category_name")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("lines").alias("order_count"),
            _mean_unit_price(),
        )
        .orderBy(best_seller_order())
        .limit(count)
    )


def best_sellers_per_category(tables: SalesTables, count: int = 10) -> DataFrame:
    """Return the top products per year and named category. Ties share a rank and are all kept."""
    rank_window = Window.partitionBy("year", "category_name").orderBy(
        F.desc_nulls_last("total_revenue")
    )
    return (
        filter_named_categories(line_sums.summarize_by_product(tables, "year"), tables)
        .withColumnRenamed("revenue", "total_revenue")
        .select("year", "category_name", "product_id", "product_name", "total_revenue")
        .withColumn("rank", F.rank().over(rank_window))
        .filter(F.col("rank") <= count)
    )


def units_by_name(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return units sold per product name, excluding lines without a matching product."""
    units = lines.groupBy("product_id").agg(F.sum("order_qty").alias("units"))
    return (
        units.join(products, "product_id")
        .groupBy(F.col("name").alias("product_name"))
        .agg(F.sum("units").alias("total_quantity"))
    )


def performance(tables: SalesTables) -> DataFrame:
    """Return revenue, units, distinct orders, mean price and category share per sold product.

    Lines are first aggregated per order and product, so a row count gives the distinct order count.
    The category share window processes one row per product, regardless of sales volume.
    """
    order_summaries = aggregate_per_order(
        tables, lambda lines: line_sums.summarize(lines, "sales_order_id", "product_id")
    )
    totals = order_summaries.groupBy("product_id").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.count("*").alias("order_count"),
        _mean_unit_price(),
    )
    sales = join_catalogue(totals, tables, product_join="inner").select(
        "product_id", "product_name", "category_name", *totals.columns[1:]
    )
    category_revenue = F.sum("total_revenue").over(Window.partitionBy("category_name"))
    return sales.withColumn(
        "category_share", safe_divide(F.col("total_revenue"), category_revenue)
    )


def margin_by_year(tables: SalesTables) -> DataFrame:
    """Compute margin (revenue minus standard cost) per product and year.

    Lines with a null amount, quantity or product cost would distort the margin, so they are
    excluded from the monetary columns and counted in `uncosted_lines`.
    """
    is_complete = F.isnotnull("line_total") & F.isnotnull("order_qty")
    sales = (
        order_lines(tables)
        .groupBy("product_id", "year")
        .agg(
            F.sum(F.when(is_complete, F.col("line_total"))).alias("revenue"),
            F.sum(F.when(is_complete, F.col("order_qty"))).alias("units"),
            F.count_if(is_complete).alias("complete_lines"),
            F.count("*").alias("lines"),
        )
    )
    has_cost = F.isnotnull("standard_cost")
    revenue = F.when(has_cost, F.col("revenue"))
    cost = (F.col("units") * F.col("standard_cost")).cast(LINE_AMOUNT)
    costed_lines = F.when(has_cost, F.col("complete_lines")).otherwise(0)
    return sales.join(broadcast_if_small(tables["product"]), "product_id").select(
        "product_id",
        "year",
        revenue.alias("total_revenue"),
        cost.alias("total_cost"),
        (revenue - cost).alias("margin"),
        (100 * safe_divide(revenue - cost, revenue)).alias("margin_percent"),
        (F.col("lines") - costed_lines).alias("uncosted_lines"),
    )


def abc_classes(
    tables: SalesTables, a_limit: float = 0.80, b_limit: float = 0.95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, based on cumulative revenue share.

    In descending revenue order, a product is class A if the preceding products account for less
    than `a_limit` of total revenue, B if they account for less than `b_limit`, and C otherwise.
    """
    if not 0 < a_limit <= b_limit <= 1:
        raise ValueError("Class limits must satisfy 0 < a_limit <= b_limit <= 1")
    product_revenue = materialize(
        filter_known_products(line_sums.summarize_by_product(tables), tables)
        .filter(F.col("revenue") > 0)
        .selectExpr("product_id", "revenue AS total_revenue")
    )
    ranked = add_sequence_columns(
        product_revenue,
        order_by=[F.desc("total_revenue"), "product_id"],
        add=SequenceColumns(
            position="rank", running_sums={"cumulative": "total_revenue"}
        ),
    ).withColumn("overall", product_revenue.agg(F.sum("total_revenue")).scalar())

    def is_prior_share_below(limit: float) -> Column:
        threshold = Fraction(str(limit))
        prior_revenue = F.col("cumulative") - F.col("total_revenue")
        return (
            prior_revenue * threshold.denominator
            < F.col("overall") * threshold.numerator
        )

    abc_class = (
        F.when(is_prior_share_below(a_limit), "A")
        .when(is_prior_share_below(b_limit), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_revenue",
        "rank",
        safe_divide(F.col("cumulative"), F.col("overall")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _mean_unit_price() -> Column:
    return mean_from_total(F.sum("unit_prices"), F.sum("lines_with_price")).alias(
        "avg_unit_price"
    )
