"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import marts
from salesloom.operators import estimates, rfm
from salesloom.operators.quantiles import approximate_cut_points
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables, read_table


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly customer sketches and estimate distinct customers by month, year and overall."""
    tables = SalesTables.in_folder(spark, data_dir)
    return estimates.unique_customers(
        marts.publish_customer_sketches(tables, Lake.scratch(spark))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of order totals for each year."""
    return estimates.estimate_order_value_quantiles(
        read_table(spark, data_dir, "order_header")
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score exact recency, frequency and monetary (RFM) values against approximate quantiles."""
    return rfm.scores(
        read_table(spark, data_dir, "order_header"), approximate_cut_points
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who bought each product."""
    return estimates.estimate_product_reach(SalesTables.in_folder(spark, data_dir))
