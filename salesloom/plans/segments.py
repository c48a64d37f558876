"""Queries that score, segment and cluster customers, and predict repeat purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import marts
from salesloom.operators import clustering, repeat_purchase, rfm
from salesloom.plans.customers import ATTRIBUTABLE_ORDERS_SQL
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables, read_table


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value."""
    return rfm.scores(read_table(spark, data_dir, "order_header"))


RFM_SCORES_SQL = f"""
WITH measures AS (
    SELECT customer_id,
           (max(max(order_date)::DATE) OVER () - max(order_date)::DATE)::INT AS recency,
           count(*) AS frequency, coalesce(sum(total_due), 0)::DECIMAL(29, 4) AS monetary,
           greatest(count(*) OVER () - 1, 1) AS others
    FROM ({ATTRIBUTABLE_ORDERS_SQL}) GROUP BY 1
)
SELECT customer_id, recency, frequency, monetary,
       least(5, 1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // others)::INT AS r_score,
       least(5, 1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // others)::INT AS f_score,
       least(5, 1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // others)::INT AS m_score
FROM measures
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT *, CASE WHEN r_score >= 3 AND f_score + m_score >= 6 THEN 'loyal'
               WHEN r_score >= 3 THEN 'promising'
               WHEN f_score + m_score >= 6 THEN 'at_risk' ELSE 'lapsed' END AS segment
FROM ({RFM_SCORES_SQL})
"""


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish RFM segments; return the customer count, order count and revenue per segment."""
    tables = SalesTables.in_folder(spark, data_dir)
    return rfm.segment_totals(
        marts.publish_customer_segments(tables, Lake.scratch(spark))
    )


CUSTOMER_SEGMENTATION_SQL = f"""
SELECT segment, count(*) AS customers, sum(frequency)::BIGINT AS order_count,
       sum(monetary)::DECIMAL(29, 4) AS total_revenue
FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY 1
"""


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2014, 1, 1),
    end: datetime = datetime(2015, 1, 1),
) -> DataFrame:
    """Count customers per segment transition between `start` and `end`."""
    return rfm.segment_migration(
        read_table(spark, data_dir, "order_header"), start, end
    )


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH all_orders AS (SELECT * FROM order_header),
earlier AS (
    WITH order_header AS (SELECT * FROM all_orders WHERE order_date < TIMESTAMP '2014-01-01')
    {CUSTOMER_SEGMENTS_SQL}
), later AS (
    WITH order_header AS (SELECT * FROM all_orders WHERE order_date < TIMESTAMP '2015-01-01')
    {CUSTOMER_SEGMENTS_SQL}
)
SELECT coalesce(earlier.segment, 'new') AS from_segment, later.segment AS to_segment,
       count(*) AS customers
FROM later LEFT JOIN earlier USING (customer_id) GROUP BY 1, 2
"""


def customer_clusters(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1
) -> DataFrame:
    """Publish k-means cluster assignments for customers with orders, based on RFM features."""
    tables = SalesTables.in_folder(spark, data_dir)
    return marts.publish_customer_clusters(tables, Lake.scratch(spark), k, seed)


def customer_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unexplained variance for two to eight clusters to help choose k."""
    orders_df = read_table(spark, data_dir, "order_header")
    return clustering.compare_cluster_counts(rfm.compute_metrics(orders_df))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2014, 7, 1)
) -> DataFrame:
    """Predict each customer's probability of ordering in the 180 days from `cutoff`."""
    return repeat_purchase.predict(read_table(spark, data_dir, "order_header"), cutoff)
