"""Sketch-based approximate aggregations with bounded shuffle state per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.periods import order_month, order_year
from salesloom.operators.lines import order_lines
from salesloom.operators.orders import filter_attributable
from salesloom.schemas import MONEY
from salesloom.session import shuffle_partitions
from salesloom.sources.tables import SalesTables

# Log2 of the HyperLogLog bucket count. The standard error is 1.04 / sqrt(2 ** lg_k).
MONTH_SKETCH_LG_K = 14
PRODUCT_SKETCH_LG_K = 12

# A KLL sketch of this size has a normalized rank error under 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192

# Quantile sketches store doubles. Larger amounts lose precision, so exact values are looked up.
_MAX_EXACT_DOUBLE = 100_000_000_000


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each month's order count and a mergeable HLL sketch of its customers (up to 8 KB)."""
    return (
        filter_attributable(orders)
        .groupBy(order_year(), order_month())
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", MONTH_SKETCH_LG_K).alias("customers"),
        )
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall by merging monthly sketches."""
    level = F.element_at(
        F.lit(["month", "year", "all"]), 1 + F.bit_count(F.grouping_id())
    )
    return (
        sketches.rollup("year", "month")
        .agg(
            level.alias("level"),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
        .filter(F.col("order_count") > 0)
        .select("level", "year", "month", "order_count", "unique_customers")
    )


def estimate_product_reach(tables: SalesTables) -> DataFrame:
    """Return line count and approximate distinct customers per product id, over known orders."""
    customer_sketch = F.hll_sketch_agg("customer_id", PRODUCT_SKETCH_LG_K)
    return (
        order_lines(tables)
        .filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_line_count"),
            F.hll_sketch_estimate(customer_sketch).alias("unique_customers"),
        )
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per year. Each result is an actual order total.

    Each scan task builds its own sketches. They are merged in two stages so that no single task
    receives all of a year's partial sketches.
    """
    totals = orders.filter(F.isnotnull("total_due")).select(order_year(), "total_due")
    total_as_double = F.col("total_due").cast("double")
    fractions = [percent / 100 for percent in percents]
    merge_group = F.spark_partition_id() % shuffle_partitions(orders.sparkSession)
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = (
        totals.withColumn("group", merge_group)
        .groupBy("year", "group")
        .agg(
            F.count("*").alias("orders"),
            F.kll_sketch_agg_double(total_as_double, QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("year")
        .agg(
            F.lit(list(percents)).alias("percent"),
            F.sum("orders").alias("order_count"),
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(fractions)).alias(
                "estimate"
            ),
        )
        .select("year", "order_count", F.inline(F.arrays_zip("percent", "estimate")))
    )
    # File statistics let this second scan skip all data unless a total exceeds _MAX_EXACT_DOUBLE.
    large_totals = (
        totals.filter(
            ~F.col("total_due").between(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE)
        )
        .groupBy(F.col("year").alias("huge_year"), total_as_double.alias("rounded"))
        .agg(F.min("total_due").alias("actual"))
    )
    order_value = F.coalesce("actual", F.col("estimate").try_cast(MONEY))
    return estimates.join(
        large_totals, F.expr("year <=> huge_year AND estimate = rounded"), "left"
    ).select("year", "percent", "order_count", order_value.alias("order_value"))
