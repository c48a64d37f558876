"""Queries that reconcile differences between revenue figures."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import reconciliation
from salesloom.plans.lines import SALES_VIEW_SQL
from salesloom.plans.streams import CURRENT_ORDERS_SQL
from salesloom.sources.tables import SalesTables, read_table


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue difference between the yearly overview and the category table."""
    return reconciliation.revenue_bridge(SalesTables.in_folder(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
WITH billed AS (
    SELECT year(order_date)::INT AS year, sum(total_due) AS due, sum(tax_amt) AS taxes,
           sum(freight) AS freights
    FROM order_header GROUP BY 1
), sold AS (
    SELECT year(order_date) AS year, sum(line_total) FILTER (category_name IS NOT NULL) AS named,
           sum(line_total) FILTER (category_name IS NULL) AS unnamed
    FROM ({SALES_VIEW_SQL}) GROUP BY 1
)
SELECT billed.year, coalesce(due, 0)::DECIMAL(38, 6) AS order_revenue,
       coalesce(named, 0) AS category_revenue, coalesce(unnamed, 0) AS unclassified_revenue,
       coalesce(taxes, 0)::DECIMAL(38, 6) AS tax, coalesce(freights, 0)::DECIMAL(38, 6) AS freight,
       order_revenue - category_revenue - unclassified_revenue - tax - freight AS unexplained
FROM billed LEFT JOIN sold ON sold.year IS NOT DISTINCT FROM billed.year
"""


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue deltas for months that have changed since the full load."""
    tables = SalesTables.in_folder(spark, data_dir)
    return reconciliation.find_restated_months(
        tables["order_header"], tables["order_header_changes"]
    )


RESTATED_MONTHS_SQL = f"""
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
       sum(sign)::BIGINT AS order_change,
       coalesce(sum(sign * total_due), 0)::DECIMAL(29, 4) AS revenue_change
FROM (
    SELECT order_date, total_due, 1 AS sign FROM ({CURRENT_ORDERS_SQL})
    UNION ALL SELECT order_date, total_due, -1 FROM order_header
)
GROUP BY 1, 2 HAVING order_change <> 0 OR revenue_change <> 0
"""


def double_entered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines and the amount by which they overstate revenue."""
    return reconciliation.find_duplicate_entries(
        read_table(spark, data_dir, "order_detail")
    )


DOUBLE_ENTERED_LINES_SQL = """
SELECT sales_order_id, product_id, order_qty, unit_price, line_total,
       min(sales_order_detail_id) AS first_line_id, count(*) AS copies,
       sum(line_total) - line_total AS surplus_revenue
FROM order_detail WHERE sales_order_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING copies > 1
"""
