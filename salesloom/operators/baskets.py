"""Market-basket analysis. A basket is the set of distinct products on one order."""

import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators.hot_keys import split_hot_keys
from salesloom.operators.lookups import broadcast_if_small
from salesloom.operators.sets import union_all
from salesloom.scratch import ScratchWorkspace, materialize
from salesloom.session import run_concurrently, shuffle_partitions

MAX_PAIRED_LINES = 500
_SALT_BUCKETS = 32
_FAMILIES_PER_FINGERPRINT = 16


def find_bought_together(
    lines: DataFrame, partners: int = 5, max_paired_lines: int = MAX_PAIRED_LINES
) -> DataFrame:
    """Return the top `partners` co-purchased products for each product, with confidence and lift.

    Only orders with up to about `max_paired_lines` lines are exploded into product pairs, which
    bounds the number of pairs per line. Larger (bulk) orders are still counted in full by
    `_add_bulk_order_counts`, which pairs product families instead. The limit does not affect the
    result.
    """
    regular_items, bulk_items = split_hot_keys(
        _select_basket_items(lines), "sales_order_id", max_paired_lines
    )
    baskets = _build_baskets(regular_items)
    basket_products = baskets.select(F.explode("products").alias("product_id"))
    orders = baskets.select("sales_order_id")
    pairs = _count_product_pairs(baskets)
    if bulk_items is not None:
        bulk_items = materialize(bulk_items.distinct())
        basket_products = basket_products.unionByName(bulk_items.select("product_id"))
        orders = orders.unionByName(bulk_items.select("sales_order_id").distinct())
        pairs = _add_bulk_order_counts(pairs, bulk_items, partners)

    basket_counts = basket_products.groupBy("product_id").agg(
        F.count("*").alias("baskets")
    )
    other_basket_counts = basket_counts.toDF("other_product_id", "other_baskets")
    confidence = F.col("shared_orders") / F.col("baskets")
    lift = confidence * orders.agg(F.count("*")).scalar() / F.col("other_baskets")
    return (
        _top_n_per_key(pairs, "product_id", _partner_sort_order(), partners)
        .join(basket_counts, "product_id")
        .join(other_basket_counts, "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "shared_orders",
            "rank",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, min_share: float = 0.005
) -> DataFrame:
    """Return all itemsets that occur in at least `min_orders` baskets and `min_share` of all baskets.

    The search is level-wise, as in Apriori: each pass extends only the frequent itemsets by one
    product. A pass shuffles only counts, whereas FP-growth would send all of a product's baskets
    to a single task.

    Products on too few lines are pruned before the baskets are built. At most (mean lines per
    order / `min_share`) products remain, which also bounds the basket size.
    """
    items = _select_basket_items(lines)
    basket_count, line_counts = run_concurrently(
        lines.sparkSession,
        items.select("sales_order_id").distinct().count,
        lambda: materialize(items.groupBy("product_id").count()),
    )
    min_count = max(min_orders, math.ceil(Fraction(str(min_share)) * basket_count))
    candidate_products = broadcast_if_small(line_counts).filter(
        F.col("count") >= min_count
    )
    baskets = _build_baskets(items.join(candidate_products, "product_id", "left_semi"))

    with ScratchWorkspace(lines.sparkSession) as workspace:
        levels = list(_iter_itemset_levels(baskets, min_count, workspace))
    itemsets = union_all(
        level.select(
            F.sort_array(F.array(level.columns[:-1])).alias("products"), "order_count"
        )
        for level in levels
    )
    return itemsets.select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_ids"),
        F.size("products").alias("set_size"),
        "order_count",
        (F.col("order_count") / basket_count).alias("support"),
    )


def _iter_itemset_levels(
    baskets: DataFrame, min_count: int, workspace: ScratchWorkspace
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size, up to and including the first empty level.

    Occurrences that can still be extended are materialized to avoid recomputing earlier levels.
    """
    item_cols = []
    extendable = baskets.selectExpr("products AS rest")
    while True:
        item_cols = [*item_cols, f"product_{len(item_cols) + 1}"]
        occurrences = _extend_itemsets(extendable, item_cols)
        counts = occurrences.groupBy(item_cols).agg(F.count("*").alias("order_count"))
        level = materialize(counts.filter(F.col("order_count") >= min_count))
        yield level
        if level.isEmpty():
            return
        frequent = occurrences.join(broadcast_if_small(level), item_cols, "left_semi")
        extendable = workspace.store(frequent.filter(F.size("rest") > 0))


def _extend_itemsets(occurrences: DataFrame, members: list[str]) -> DataFrame:
    """Extend each itemset by exploding the remaining products (`rest`) into the last `members` column."""
    return occurrences.selectExpr(
        "*", f"posexplode(rest) AS (place, {members[-1]})"
    ).selectExpr(*members, "slice(rest, place + 2, size(rest)) AS rest")


def _select_basket_items(lines: DataFrame) -> DataFrame:
    return lines.select("sales_order_id", "product_id").filter(
        F.isnotnull("sales_order_id") & F.isnotnull("product_id")
    )


def _build_baskets(items: DataFrame) -> DataFrame:
    products = F.sort_array(F.collect_set("product_id")).alias("products")
    return materialize(items.groupBy("sales_order_id").agg(products))


def _count_product_pairs(baskets: DataFrame) -> DataFrame:
    """Count shared baskets per ordered product pair. Each pair is counted once and then mirrored."""
    return (
        baskets.filter(F.size("products") > 1)
        # Exploding multiplies the rows, so partitioning by input size would give too few tasks.
        .repartition(shuffle_partitions(baskets.sparkSession), "sales_order_id")
        .selectExpr("products", "posexplode(products) AS (place, smaller)")
        .selectExpr(
            "smaller", "explode(slice(products, place + 2, size(products))) AS larger"
        )
        .groupBy("smaller", "larger")
        .count()
        .selectExpr(
            "stack(2, smaller, larger, larger, smaller) AS (product_id, other_product_id)",
            "count AS shared_orders",
        )
    )


def _add_bulk_order_counts(
    pairs: DataFrame, bulk_items: DataFrame, partners: int
) -> DataFrame:
    """Add bulk-order counts to every pair that could rank in a product's top `partners`.

    Products in a family appear on exactly the same bulk orders, so these orders are counted per
    family pair: even an order for the whole catalogue yields only a few families. A pair with no
    regular order in common ranks on its bulk count alone, so the only candidates needed beyond the
    existing pairs are each family's top partners by that count.
    """
    families = broadcast_if_small(materialize(_assign_product_families(bulk_items)))
    other_families = families.toDF("other_product_id", "other_family")
    family_pairs = materialize(
        _count_family_pairs(bulk_items.join(families, "product_id"))
    )

    # Keep one extra, because a product can appear among its own family's top partners.
    top_members = _top_n_per_key(
        other_families, "other_family", ["other_product_id"], partners + 1
    )
    candidates = family_pairs.join(top_members.drop("rank"), "other_family")
    bulk_only_pairs = (
        _top_n_per_key(candidates, "family", _partner_sort_order(), partners + 1)
        .join(families, "family")
        .filter("product_id != other_product_id")
        .selectExpr("product_id", "other_product_id", "0L AS shared_orders")
    )
    bulk_counts = broadcast_if_small(family_pairs).withColumnRenamed(
        "shared_orders", "in_bulk"
    )
    return (
        pairs.unionByName(bulk_only_pairs)
        .groupBy("product_id", "other_product_id")
        .agg(F.sum("shared_orders").alias("ordinary"))
        .join(families, "product_id", "left")
        .join(other_families, "other_product_id", "left")
        # Fall back to the product id for products with no bulk orders; null keys would skew the join.
        .withColumn("family", F.coalesce("family", "product_id"))
        .withColumn("other_family", F.coalesce("other_family", "other_product_id"))
        .join(bulk_counts, ["family", "other_family"], "left")
        .selectExpr(
            "product_id",
            "other_product_id",
            "ordinary + nvl(in_bulk, 0) AS shared_orders",
        )
    )


def _assign_product_families(bulk_items: DataFrame) -> DataFrame:
    """Assign each product to a `family`, identified by the family's smallest product id.

    Products are grouped by a 128-bit fingerprint of their order ids, which avoids collecting the
    ids. Each group is salted into several families so that none becomes a hot key.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "sales_order_id")) for seed in (1, 2)]
    salt = F.pmod(F.xxhash64("product_id"), F.lit(_FAMILIES_PER_FINGERPRINT))
    family = F.min("product_id").over(Window.partitionBy("fingerprint", salt))
    return (
        bulk_items.groupBy("product_id")
        .agg(F.array(hashes).alias("fingerprint"))
        .select("product_id", family.alias("family"))
    )


def _count_family_pairs(members: DataFrame) -> DataFrame:
    """Count shared orders per family pair, salting the self-join to spread each order across tasks."""
    order_families = members.select("sales_order_id", "family").distinct()
    left = order_families.withColumn(
        "salt", F.pmod(F.xxhash64("family"), F.lit(_SALT_BUCKETS)).cast("int")
    )
    right = order_families.selectExpr(
        "sales_order_id",
        "family AS other_family",
        f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt",
    )
    return (
        left.repartition(
            shuffle_partitions(members.sparkSession), "sales_order_id", "salt"
        )
        .join(right, ["sales_order_id", "salt"])
        .groupBy("family", "other_family")
        .agg(F.count("*").alias("shared_orders"))
    )


def _partner_sort_order() -> list[Column]:
    return [F.desc("shared_orders"), F.asc("other_product_id")]


def _top_n_per_key(rows: DataFrame, key: str, order_by: list, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)
