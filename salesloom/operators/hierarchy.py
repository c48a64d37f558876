"""Drill-down totals along the product hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators import line_sums
from salesloom.operators.lines import aggregate_per_order
from salesloom.operators.lookups import broadcast_if_small
from salesloom.operators.sets import union_all
from salesloom.schemas import CATALOGUE_TABLES
from salesloom.sources.tables import SalesTables

# One level per catalogue table, from the bottom up, plus the grand total.
LEVELS = ("product", "subcategory", "category", "all")


def totals(tables: SalesTables) -> DataFrame:
    """Return revenue, units, and exact order and customer counts for every node with sales.

    Each line counts once per level, under a null node where a foreign key is null or unmatched.
    Additive measures are rolled up from product summaries. Distinct counts are not additive and
    need far more intermediate rows, so they are computed separately to keep those rows narrow.
    """
    amounts = _explode_levels(
        line_sums.summarize_by_product(tables), tables, "revenue", "quantity"
    )
    metrics = (
        amounts.unionByName(
            _count_orders_and_customers(tables), allowMissingColumns=True
        )
        .groupBy("depth", "node_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("orders").alias("order_count"),
            F.sum("customers").alias("unique_customers"),
        )
    )
    node_names = union_all(
        tables[table].selectExpr(
            f"{depth} AS depth", f"{table}_id AS node_id", "name AS node_name"
        )
        for depth, table in enumerate(CATALOGUE_TABLES)
    )
    level = F.lit(list(LEVELS))[F.col("depth")].alias("level")
    return metrics.join(node_names, ["depth", "node_id"], "left").select(
        level, "node_id", "node_name", *metrics.columns[2:]
    )


def _count_orders_and_customers(tables: SalesTables) -> DataFrame:
    """Count distinct orders and customers per node without shuffling a whole node to one task.

    The join and the deduplication at all levels share a single partitioning by order id.
    """

    def get_distinct_order_nodes(lines: DataFrame) -> DataFrame:
        return _explode_levels(
            lines, tables, "sales_order_id", "customer_id"
        ).distinct()

    return (
        aggregate_per_order(tables, get_distinct_order_nodes)
        .groupBy("depth", "node_id", "customer_id")
        .count()
        .groupBy("depth", "node_id")
        .agg(F.sum("count").alias("orders"), F.count("customer_id").alias("customers"))
    )


def _explode_levels(df: DataFrame, tables: SalesTables, *columns: str) -> DataFrame:
    """Explode each row into one row per level, with that level's node id or null if unmatched."""
    join_keys = [f"{table}_id" for table in CATALOGUE_TABLES]
    for depth, table in enumerate(CATALOGUE_TABLES):
        node_and_parent_keys = join_keys[depth : depth + 2]
        lookup = broadcast_if_small(tables[table]).selectExpr(
            *node_and_parent_keys, f"{join_keys[depth]} AS node_{depth}"
        )
        df = df.join(lookup, join_keys[depth], "left")
    stack_expr = (
        "stack(4, 0, node_0, 1, node_1, 2, node_2, 3, NULL) AS (depth, node_id)"
    )
    return df.selectExpr(stack_expr, *columns)
