"""Product recommendations using item-to-item collaborative filtering, with holdout evaluation."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.amounts import safe_divide, sum_or_zero
from salesloom.operators.baskets import find_bought_together
from salesloom.operators.lines import filter_known_products, order_lines
from salesloom.operators.lookups import broadcast_if_small
from salesloom.operators.orders import filter_placed_before, filter_placed_since
from salesloom.operators.sequences import SequenceColumns, add_sequence_columns
from salesloom.operators.sets import union_all
from salesloom.scratch import materialize
from salesloom.session import run_concurrently, shuffle_partitions
from salesloom.sources.tables import SalesTables

# A product pair with this many shared orders gets weight 0.5; the weight tends to 1 with more.
SHRINKAGE_ORDERS = 3
# Default number of nearest neighbours kept per product.
NUM_NEIGHBOURS = 10

_PURCHASE_KEY = ["customer_id", "product_id"]


@dataclass(frozen=True)
class RecommenderModel:
    """A fitted recommender, stored as three materialized DataFrames.

    `owned` holds each customer's purchased products, `popularity` each product's `share` of all
    customers and its rank (`place`), and `links` each product's `affinity` to its nearest neighbours.
    """

    owned: DataFrame
    popularity: DataFrame
    links: DataFrame


def build_purchases(tables: SalesTables) -> DataFrame:
    """Materialize the order lines that have a customer and a catalogue product.

    Credit lines are included so that customers are not recommended products they returned.
    """
    return materialize(
        filter_known_products(order_lines(tables), tables)
        .filter(F.isnotnull("customer_id"))
        .select("sales_order_id", "order_date", *_PURCHASE_KEY)
    )


def fit_recommender(
    purchases: DataFrame, neighbours: int = NUM_NEIGHBOURS
) -> RecommenderModel:
    """Compute product popularity and item-to-item affinities from `build_purchases` output."""
    (owned, popularity), affinities = run_concurrently(
        purchases.sparkSession,
        lambda: _compute_ownership_and_popularity(purchases),
        lambda: _compute_item_affinities(purchases, neighbours),
    )
    return RecommenderModel(owned, popularity, affinities)


def recommend(model: RecommenderModel, count: int = 10) -> DataFrame:
    """Return the top `count` products each customer has not bought, with score and rank.

    A product's score is its total affinity to the customer's purchases plus its share of all
    customers. Only candidates are scored, but the result is exact: a product with no affinity can
    qualify only if it is among the (`count` + number owned) most popular.
    """
    # All candidates derive from these rows, so each customer's data stays in one partition.
    owned = model.owned.repartition(
        shuffle_partitions(model.owned.sparkSession), "customer_id"
    )
    popularity = broadcast_if_small(model.popularity)
    popular_items = (
        owned.groupBy("customer_id")
        .agg(F.sequence(F.lit(1), F.count("*") + count).alias("places"))
        .select("customer_id", F.explode("places").alias("place"))
        .join(popularity, "place")
    )
    similar_items = owned.join(broadcast_if_small(model.links), "product_id")
    candidates = [
        owned.selectExpr(*_PURCHASE_KEY, "0D AS affinity", "true AS owned"),
        popular_items.selectExpr(*_PURCHASE_KEY, "0D AS affinity", "false AS owned"),
        similar_items.selectExpr(
            "customer_id", "neighbour AS product_id", "affinity", "false AS owned"
        ),
    ]
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        union_all(candidates)
        .groupBy(_PURCHASE_KEY)
        .agg(F.sum("affinity").alias("affinity"), F.bool_or("owned").alias("owned"))
        .filter("NOT owned")
        .join(popularity, "product_id")
        .selectExpr(*_PURCHASE_KEY, "affinity + share AS score")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= count)
    )


def evaluate_holdout(
    purchases: DataFrame,
    cutoff: datetime,
    count: int = 10,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Train on purchases before `cutoff` and evaluate on products first bought from then on.

    Returns one row for the model and one for a best-seller baseline, over customers active in both
    periods. `hit_rate` is the fraction of them with at least one correct recommendation, and
    `recall` is the fraction of their new products that were recommended.
    """
    fitted_model = fit_recommender(filter_placed_before(purchases, cutoff), neighbours)
    holdout = materialize(
        filter_placed_since(purchases, cutoff)
        .select(_PURCHASE_KEY)
        .distinct()
        .join(fitted_model.owned, _PURCHASE_KEY, "left_anti")
        .join(fitted_model.owned, "customer_id", "left_semi")
    )
    eval_model = replace(
        fitted_model, owned=fitted_model.owned.join(holdout, "customer_id", "left_semi")
    )
    models = {
        "item_to_item": eval_model,
        "best_sellers": replace(eval_model, links=eval_model.links.limit(0)),
    }
    return union_all(
        holdout.join(recommend(model, count), _PURCHASE_KEY, "left")
        .groupBy("customer_id")
        .agg(F.count("rank").alias("hits"), F.count("*").alias("new_products"))
        .agg(
            F.lit(method).alias("method"),
            F.count("*").alias("customers"),
            sum_or_zero("hits").alias("hits"),
            safe_divide(F.count_if(F.col("hits") > 0), F.count("*")).alias("hit_rate"),
            safe_divide(F.sum("hits"), F.sum("new_products")).alias("recall"),
        )
        for method, model in models.items()
    )


def _compute_ownership_and_popularity(
    purchases: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    owned = materialize(purchases.select(_PURCHASE_KEY).distinct())
    owner_counts = owned.groupBy("product_id").agg(F.count("*").alias("owners"))
    ranked = add_sequence_columns(
        owner_counts, [F.desc("owners"), "product_id"], SequenceColumns("place")
    )
    share = F.col("owners") / owned.agg(F.count_distinct("customer_id")).scalar()
    return owned, materialize(
        ranked.select("product_id", "place", share.alias("share"))
    )


def _compute_item_affinities(purchases: DataFrame, neighbours: int) -> DataFrame:
    shrinkage_factor = F.col("shared_orders") / (
        F.col("shared_orders") + SHRINKAGE_ORDERS
    )
    return materialize(
        find_bought_together(purchases, partners=neighbours).select(
            "product_id",
            F.col("other_product_id").alias("neighbour"),
            (shrinkage_factor * F.col("confidence")).alias("affinity"),
        )
    )
