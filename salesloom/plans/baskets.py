"""Market basket analysis and product recommendation queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import baskets, recommendations
from salesloom.operators.recommendations import NUM_NEIGHBOURS
from salesloom.sources.tables import SalesTables, read_table

BASKET_ITEMS_SQL = """
SELECT DISTINCT sales_order_id, product_id
FROM order_detail WHERE sales_order_id IS NOT NULL AND product_id IS NOT NULL
"""


def products_bought_together(
    spark: SparkSession, data_dir: str, partners: int = 5
) -> DataFrame:
    """Return the products most often ordered together with each product."""
    return baskets.find_bought_together(
        read_table(spark, data_dir, "order_detail"), partners
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS ({BASKET_ITEMS_SQL}),
holding AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_orders
    FROM items a JOIN items b USING (sales_order_id)
    WHERE a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT pairs.*,
       row_number() OVER (
           PARTITION BY pairs.product_id ORDER BY shared_orders DESC, other_product_id
       )::INT AS rank,
       shared_orders / own.baskets AS confidence,
       confidence * (SELECT count(DISTINCT sales_order_id) FROM items) / other.baskets AS lift
FROM pairs
JOIN holding own ON own.product_id = pairs.product_id
JOIN holding other ON other.product_id = other_product_id
QUALIFY rank <= 5
"""


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, min_share: float = 0.005
) -> DataFrame:
    """Return all frequent product itemsets, of any size."""
    return baskets.find_frequent_itemsets(
        read_table(spark, data_dir, "order_detail"), min_orders, min_share
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE items AS ({BASKET_ITEMS_SQL}),
all_baskets AS (SELECT count(DISTINCT sales_order_id) AS n FROM items),
holders AS (
    SELECT DISTINCT sales_order_id, []::BIGINT[] AS products FROM items
    UNION ALL
    SELECT sales_order_id, list_append(products, product_id)
    FROM holders JOIN items USING (sales_order_id)
    WHERE len(products) = 0 OR product_id > products[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY products, product_id)
        >= (SELECT greatest(200 * 5, n) FROM all_baskets)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS order_count, count(*) / (SELECT n FROM all_baskets) AS support
FROM holders WHERE len(products) > 0 GROUP BY products
"""


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Recommend the top `count` catalogue products that each customer has not yet bought.

    The model links each product to the `num_neighbours` products most often ordered with it.
    """
    purchases = recommendations.build_purchases(SalesTables.in_folder(spark, data_dir))
    return recommendations.recommend(
        recommendations.fit_recommender(purchases, num_neighbours), count
    )


def recommendation_accuracy(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2014, 7, 1),
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Evaluate recommendations made at `cutoff` on later purchases, against a best-seller baseline."""
    purchases = recommendations.build_purchases(SalesTables.in_folder(spark, data_dir))
    return recommendations.evaluate_holdout(
        purchases, cutoff, neighbours=num_neighbours
    )
