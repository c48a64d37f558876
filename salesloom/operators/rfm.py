"""Recency, frequency and monetary value (RFM) metrics, scores from 1 to 5, and segments."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.amounts import sum_or_zero
from salesloom.functions.periods import day_index
from salesloom.operators.orders import filter_attributable, filter_placed_before
from salesloom.operators.quantiles import CutPoints, exact_cut_points
from salesloom.schemas import MONEY_SUM
from salesloom.scratch import materialize
from salesloom.session import run_concurrently

MAX_SCORE = 5
MIN_RECENT_SCORE = 3
MIN_VALUABLE_SCORE_SUM = 6

# Maps each score to its source metric. Higher is better for all three.
_SCORE_SOURCE_COLUMNS = {
    "r_score": "last_order_day",
    "f_score": "frequency",
    "m_score": "monetary",
}

CutPointFinder = Callable[[DataFrame, Sequence[str], int], CutPoints]


def compute_metrics(orders: DataFrame) -> DataFrame:
    """Return days since the last order, order count and total spend for each customer with orders.

    Recency is relative to the latest order of any customer, not today, so reruns are reproducible.
    """
    return _with_recency(_customer_totals(orders))


def scores(
    orders: DataFrame, find_cut_points: CutPointFinder = exact_cut_points
) -> DataFrame:
    """Return each customer's RFM metrics with a quintile score from 1 to 5 for each metric.

    Ties get the same score. Customers are compared with four cut points per metric rather than
    ranked, so after the first aggregation they are neither sorted nor shuffled. Pass
    `approximate_cut_points` to save a pass when approximate boundaries are acceptable.
    """
    totals = _customer_totals(orders)
    cut_points = find_cut_points(
        totals, list(_SCORE_SOURCE_COLUMNS.values()), MAX_SCORE
    )
    return _with_recency(
        totals,
        *[
            _score(metric, cut_points[metric]).alias(name)
            for name, metric in _SCORE_SOURCE_COLUMNS.items()
        ]
    )


def assign_segments(orders: DataFrame) -> DataFrame:
    """Return the RFM metrics, scores and segment for each customer with orders.

    Customers are 'loyal' if both recent and valuable, 'promising' if only recent, 'at_risk' if
    only valuable, and 'lapsed' otherwise.
    """
    is_recent = F.col("r_score") >= MIN_RECENT_SCORE
    is_valuable = F.col("f_score") + F.col("m_score") >= MIN_VALUABLE_SCORE_SUM
    segment = (
        F.when(is_recent & is_valuable, "loyal")
        .when(is_recent, "promising")
        .when(is_valuable, "at_risk")
    )
    return scores(orders).withColumn("segment", segment.otherwise("lapsed"))


def segment_totals(segments: DataFrame) -> DataFrame:
    """Aggregate the output of `assign_segments` into customers, orders and revenue per segment."""
    return segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("frequency").alias("order_count"),
        F.sum("monetary").cast(MONEY_SUM).alias("total_revenue"),
    )


def segment_migration(orders: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count customers for each transition from a segment at `start` to a segment at `end`.

    Customers whose first order falls between the two dates have `from_segment` set to 'new'.
    """
    start_segments, end_segments = run_concurrently(
        orders.sparkSession,
        lambda: assign_segments(filter_placed_before(orders, start)),
        lambda: assign_segments(filter_placed_before(orders, end)),
    )
    return (
        end_segments.selectExpr("customer_id", "segment AS to_segment")
        .join(
            start_segments.selectExpr("customer_id", "segment AS from_segment"),
            "customer_id",
            "left",
        )
        .fillna({"from_segment": "new"})
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def _customer_totals(orders: DataFrame) -> DataFrame:
    return materialize(
        filter_attributable(orders)
        .groupBy("customer_id")
        .agg(
            day_index(F.max("order_date")).alias("last_order_day"),
            F.count("*").alias("frequency"),
            sum_or_zero("total_due").alias("monetary"),
        )
    )


def _with_recency(totals: DataFrame, *extra_cols: Column) -> DataFrame:
    recency = totals.agg(F.max("last_order_day")).scalar() - F.col("last_order_day")
    return totals.select(
        "customer_id", recency.alias("recency"), "frequency", "monetary", *extra_cols
    )


def _score(metric: str, cut_points: Sequence) -> Column:
    return sum(
        ((F.col(metric) > cut_point).cast("int") for cut_point in cut_points),
        start=F.lit(1),
    )
