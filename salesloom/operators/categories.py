"""Sales by product category. Categories are grouped by exact name, not by id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.amounts import mean_from_total, safe_divide, sum_or_zero
from salesloom.operators import line_sums
from salesloom.operators.lines import (
    filter_named_categories,
    join_catalogue,
    join_order_header,
)
from salesloom.operators.revenue import with_monthly_growth
from salesloom.sources.tables import SalesTables

MONTH_KEY = ("year", "month", "category_name")


def roll_up_to_category_months(
    product_months: DataFrame, tables: SalesTables
) -> DataFrame:
    """Roll up monthly line summaries from products to named categories."""
    return line_sums.merge_summaries(
        filter_named_categories(product_months, tables), *MONTH_KEY
    )


def format_monthly_report(category_months: DataFrame) -> DataFrame:
    """Format monthly category summaries as the main analytics table, with `year` cast to string."""
    return category_months.select(
        F.col("year").cast("string"),
        "month",
        "category_name",
        F.col("revenue").alias("total_revenue"),
        F.col("lines").alias("order_line_count"),
        mean_from_total(F.col("revenue"), F.col("lines_with_revenue")).alias(
            "avg_line_total"
        ),
        F.col("quantity").alias("total_quantity"),
    )


def sales_by_month(tables: SalesTables) -> DataFrame:
    """Aggregate revenue, lines and units by month and named category; undated orders get a null month."""
    return format_monthly_report(
        line_sums.summarize_by_category(tables, "year", "month")
    )


def sales_by_year(tables: SalesTables) -> DataFrame:
    """Aggregate revenue, line count and mean line total by year and named category."""
    return line_sums.summarize_by_category(tables, "year").select(
        "year",
        "category_name",
        F.col("revenue").alias("total_revenue"),
        F.col("lines").alias("order_line_count"),
        mean_from_total(F.col("revenue"), F.col("lines_with_revenue")).alias(
            "avg_line_total"
        ),
    )


def sales_by_year_with_unknown(tables: SalesTables) -> DataFrame:
    """Sum yearly revenue by category for all known products; missing category names group under null."""
    product_years = join_catalogue(
        line_sums.summarize_by_product(tables, "year"), tables, product_join="inner"
    )
    return product_years.groupBy("category_name", "year").agg(
        F.sum("revenue").alias("total_revenue")
    )


def sales_by_year_and_customer(tables: SalesTables) -> DataFrame:
    """Aggregate revenue, units, orders and lines by year, named category and customer.

    Lines are pre-aggregated to one row per order and category. This reduces very large orders to a
    few rows before the join, and replaces a distinct count of orders with a plain count.
    """
    per_order = line_sums.summarize(
        filter_named_categories(tables["order_detail"], tables),
        "sales_order_id",
        "category_name",
    )
    return (
        join_order_header(per_order, tables)
        .groupBy("year", "category_name", "customer_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
            F.count("*").alias("order_count"),
            F.sum("lines").alias("order_line_count"),
        )
    )


def revenue_shares(tables: SalesTables) -> DataFrame:
    """Compute each category's share of total line revenue. Uncategorized revenue groups under null.

    The unpartitioned window is safe because its input has only one row per category.
    """
    totals = (
        join_catalogue(line_sums.summarize_by_product(tables), tables)
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    return totals.withColumn("share", safe_divide(F.col("total_revenue"), grand_total))


def monthly_growth(tables: SalesTables) -> DataFrame:
    """Compute each category's monthly revenue and its growth since the previous month with sales."""
    monthly_revenue = _dated_monthly_sales(tables).selectExpr(
        "category_name", "year", "month", "revenue AS monthly_revenue"
    )
    return with_monthly_growth(monthly_revenue, "category_name")


def revenue_trend(tables: SalesTables) -> DataFrame:
    """Fit a least-squares line to each category's monthly revenue and forecast the next month.

    The series runs from the first to the last month with sales, indexed from 0, and months without
    sales count as 0. They contribute nothing to the sums, so no gap filling is needed: for
    x = 0..n-1 the fit depends only on n, sum(y) and sum(x*y), all of which stay exact decimals.
    """
    month_index = F.col("year") * 12 + F.col("month")
    weighted_sum = sum_or_zero(month_index * F.col("revenue")) - F.min(
        month_index
    ) * sum_or_zero("revenue")
    regression_stats = (
        _dated_monthly_sales(tables)
        .groupBy("category_name")
        .agg(
            (F.max(month_index) - F.min(month_index) + 1).alias("months"),
            sum_or_zero("revenue").alias("sum_y"),
            weighted_sum.alias("sum_xy"),
        )
    )
    n = F.col("months").cast("long")
    sum_y = F.col("sum_y")
    sum_xy = F.col("sum_xy")
    slope = F.coalesce(
        safe_divide(12 * sum_xy - 6 * (n - 1) * sum_y, n * (n * n - 1)), F.lit(0.0)
    )
    intercept = safe_divide(2 * (2 * n - 1) * sum_y - 6 * sum_xy, n * (n + 1))
    return regression_stats.select(
        "category_name",
        "months",
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * n).alias("next_month_revenue"),
    )


def price_and_volume_effects(tables: SalesTables) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects.

    For products with a positive net quantity in both years, the volume effect is the change in
    units at the prior year's mean price, and the price effect is the remainder. All other products
    make up the assortment effect. Only dated lines with a quantity and an amount are included, and
    a category must have such lines in both years.
    """
    complete_lines = tables["order_detail"].dropna(subset=["order_qty", "line_total"])
    product_years = line_sums.summarize_by_product(
        tables.replacing(order_detail=complete_lines), "year"
    )
    # Emit each product-year twice: for its own year, and as the prior year of the next one.
    year_over_year = (
        filter_named_categories(product_years.dropna(subset=["year"]), tables)
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(
            "category_name", "product_id", (F.col("year") + F.col("lag")).alias("year")
        )
        .agg(
            *[
                F.sum(F.when(F.col("lag") == lag, F.col(metric))).alias(prefix + metric)
                for lag, prefix in enumerate(["", "prev_"])
                for metric in ("revenue", "quantity")
            ]
        )
    )
    revenue, qty, prev_revenue, prev_qty = (
        F.coalesce(metric, F.lit(0)) for metric in year_over_year.columns[-4:]
    )
    is_comparable = (qty > 0) & (prev_qty > 0)
    return (
        year_over_year.groupBy("category_name", "year")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("prev_revenue").alias("prev_revenue"),
            sum_or_zero(
                F.when(
                    is_comparable,
                    safe_divide((qty - prev_qty) * prev_revenue, prev_qty),
                )
            ).alias("volume_effect"),
            sum_or_zero(
                F.when(
                    is_comparable,
                    safe_divide(revenue * prev_qty - prev_revenue * qty, prev_qty),
                )
            ).alias("price_effect"),
            sum_or_zero(F.when(~is_comparable, revenue - prev_revenue)).alias(
                "assortment_effect"
            ),
        )
        .dropna(subset=["revenue", "prev_revenue"])
    )


def _dated_monthly_sales(tables: SalesTables) -> DataFrame:
    return line_sums.summarize_by_category(tables, "year", "month").filter(
        F.isnotnull("year")
    )
