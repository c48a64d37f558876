"""A propensity model that estimates how likely each customer is to order again."""

import logging
import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.amounts import sum_or_zero
from salesloom.functions.periods import timestamp_ntz_literal
from salesloom.operators.orders import filter_attributable, filter_placed_before
from salesloom.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = (
    "log1p(recency)",
    "recency / 365",
    "log1p(frequency)",
    "log1p(orders_last_year)",
    "log1p(tenure)",
    "log1p(greatest(spent, 0) / frequency)",
    "double(frequency = 1)",
    # Time since the last order, relative to the customer's average interval between orders.
    "log1p(recency * (frequency - 1) / (tenure - recency + 30))",
)

# Pseudo-observations (total weight 2) for the prior that recent buyers are more likely to return.
# Real data soon outweighs them, but they allow a fit on a tiny or single-class training set.
_PRIOR_EXAMPLES = """
    SELECT *, recency AS tenure, 1 AS frequency, 1 AS orders_last_year, 0 AS spent
    FROM VALUES (1, true, 0.6D), (1, false, 0.4D), (365, true, 0.2D), (365, false, 0.8D)
        AS prior (recency, ordered_again, weight)
"""


def predict(orders: DataFrame, cutoff: datetime, horizon_days: int = 180) -> DataFrame:
    """Predict each customer's probability of ordering again within `horizon_days` of `cutoff`.

    Trains a logistic regression on the latest period with known labels at the cutoff, using
    features as of one horizon earlier. If the history is shorter than two horizons, its second half
    is the label window and the odds are scaled up to the full horizon. Orders on or after the
    cutoff only populate the `ordered_again` label, which can be used to evaluate the predictions.
    """
    history_span = F.datediff(timestamp_ntz_literal(cutoff), F.min("order_date"))
    history_days = (
        filter_placed_before(filter_attributable(orders), cutoff)
        .agg(history_span)
        .first()[0]
        or 1
    )
    horizon = timedelta(horizon_days)
    label_window = timedelta(min(horizon_days, history_days / 2))
    log_odds = _fit_log_odds(
        materialize(
            _build_customer_features(orders, cutoff - label_window, label_window)
        )
    )
    probability = 1 / (1 + F.exp(-log_odds - math.log(horizon / label_window)))
    return _build_customer_features(orders, cutoff, horizon).select(
        "customer_id",
        "recency",
        "frequency",
        "ordered_again",
        probability.alias("probability"),
    )


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit the model and return its log odds as a column expression, so scoring needs no UDF."""
    positive_count, total_count = training_df.agg(
        F.count_if("ordered_again"), F.count("*")
    ).first()
    if positive_count in (0, total_count):
        log.warning(
            "%d of %d past customers returned; the prior has to decide",
            positive_count,
            total_count,
        )

    prior_df = training_df.sparkSession.sql(_PRIOR_EXAMPLES).coalesce(1)
    weighted_df = (
        training_df.drop("customer_id")
        .withColumn("weight", F.lit(1.0))
        .unionByName(prior_df)
    )
    features = [F.expr(feature) for feature in FEATURES]
    model = LogisticRegression(regParam=0.001, tol=1e-4, weightCol="weight").fit(
        weighted_df.select(
            array_to_vector(F.array(features)).alias("features"),
            F.col("ordered_again").cast("double").alias("label"),
            "weight",
        )
    )
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return model.intercept + sum(
        coefficient * feature for coefficient, feature in terms
    )


def _build_customer_features(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build customer features as of `cutoff`, labelled by whether an order followed in `horizon`."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    is_before_cutoff = F.col("order_date") < cutoff_ts
    order_age_days = F.when(is_before_cutoff, F.datediff(cutoff_ts, "order_date"))
    return (
        filter_placed_before(filter_attributable(orders), cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            F.min(order_age_days).alias("recency"),
            F.max(order_age_days).alias("tenure"),
            F.count(order_age_days).alias("frequency"),
            F.count_if(order_age_days <= 365).alias("orders_last_year"),
            sum_or_zero(F.when(is_before_cutoff, F.col("total_due")))
            .cast("double")
            .alias("spent"),
            F.bool_or(~is_before_cutoff).alias("ordered_again"),
        )
        .filter(F.col("frequency") > 0)
    )
