"""Queries on sales by product category."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import marts
from salesloom.operators import categories
from salesloom.operators.lookups import fits_broadcast
from salesloom.plans.lines import SALES_VIEW_SQL
from salesloom.schemas import CATALOGUE_TABLES, SALES_VIEW_TABLES
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables


def sales_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main analytics table: revenue, line count and units by year, month and category."""
    return categories.sales_by_month(SalesTables.in_folder(spark, data_dir))


SALES_BY_CATEGORY_YEAR_SQL = f"""
SELECT year(order_date)::VARCHAR AS year, month(order_date)::INT AS month, category_name,
       sum(line_total) AS total_revenue, count(*) AS order_line_count,
       avg(line_total) AS avg_line_total, sum(order_qty)::BIGINT AS total_quantity
FROM ({SALES_VIEW_SQL}) WHERE category_name IS NOT NULL GROUP BY 1, 2, 3
"""


def sql_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and distinct order count per category and year using Spark SQL.

    The five source tables remain registered as temporary views for ad hoc queries.
    """
    tables = SalesTables.in_folder(spark, data_dir)
    tables.register_views(SALES_VIEW_TABLES)
    broadcast_tables = ", ".join(
        name for name in CATALOGUE_TABLES if fits_broadcast(tables[name])
    )
    hint = f"/*+ BROADCAST({broadcast_tables}) */" if broadcast_tables else ""
    return spark.sql(f"""
        WITH order_categories AS (
            SELECT {hint} sales_order_id, product_category.name AS category_name,
                   sum(line_total) AS revenue, count(line_total) AS lines_with_revenue
            FROM order_detail
            JOIN product USING (product_id)
            JOIN product_subcategory USING (product_subcategory_id)
            JOIN product_category USING (product_category_id)
            WHERE product_category.name IS NOT NULL
            GROUP BY ALL
        )
        SELECT category_name, year(order_date) AS year, sum(revenue) AS total_revenue,
               count(*) AS order_count,
               try_divide(double(sum(revenue)), sum(lines_with_revenue)) AS avg_line_total
        FROM order_categories JOIN order_header USING (sales_order_id)
        GROUP BY ALL
    """)


CATEGORY_YEAR_ORDERS_SQL = f"""
SELECT category_name, year(order_date)::INT AS year, sum(line_total) AS total_revenue,
       count(DISTINCT sales_order_id) AS order_count, avg(line_total) AS avg_line_total
FROM ({SALES_VIEW_SQL}) WHERE category_name IS NOT NULL GROUP BY 1, 2
"""


def category_year_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per category and year, grouping uncategorized products separately."""
    return categories.sales_by_year_with_unknown(SalesTables.in_folder(spark, data_dir))


CATEGORY_YEAR_WITH_UNKNOWN_SQL = f"""
SELECT category_name, year(order_date)::INT AS year, sum(line_total) AS total_revenue
FROM ({SALES_VIEW_SQL}) WHERE product_id IN (SELECT product_id FROM product) GROUP BY 1, 2
"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of line revenue, reporting uncategorized revenue separately."""
    return categories.revenue_shares(SalesTables.in_folder(spark, data_dir))


CATEGORY_SHARE_SQL = f"""
SELECT category_name, sum(line_total) AS total_revenue,
       sum(line_total) / nullif(sum(sum(line_total)) OVER (), 0) AS share
FROM ({SALES_VIEW_SQL}) GROUP BY 1
"""


def category_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth for each category."""
    return categories.monthly_growth(SalesTables.in_folder(spark, data_dir))


CATEGORY_MOM_GROWTH_SQL = f"""
SELECT *,
       lag(monthly_revenue) OVER (PARTITION BY category_name ORDER BY year, month)
           AS prev_month_revenue,
       100 * (monthly_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) AS mom_growth
FROM (
    SELECT category_name, year::INT AS year, month, total_revenue AS monthly_revenue
    FROM ({SALES_BY_CATEGORY_YEAR_SQL}) WHERE month IS NOT NULL
)
"""


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each category's monthly revenue and forecast the next month."""
    return categories.revenue_trend(SalesTables.in_folder(spark, data_dir))


CATEGORY_REVENUE_TREND_SQL = f"""
WITH sold AS (
    SELECT category_name, year::INT * 12 + month AS month_no, total_revenue
    FROM ({SALES_BY_CATEGORY_YEAR_SQL}) WHERE month IS NOT NULL
), calendar AS (
    SELECT category_name, min(month_no) AS first_month,
           unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM sold GROUP BY 1
), series AS (
    SELECT category_name, month_no - first_month AS x, coalesce(total_revenue, 0)::DOUBLE AS y
    FROM calendar LEFT JOIN sold USING (category_name, month_no)
)
SELECT category_name, count(*)::INT AS months,
       CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept, intercept + slope * months AS next_month_revenue
FROM series GROUP BY 1
"""


def dashboard_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard data mart of sales by year, category and customer."""
    tables = SalesTables.in_folder(spark, data_dir)
    return marts.publish_dashboard_sales(tables, Lake.scratch(spark))


DASHBOARD_SALES_MART_SQL = f"""
SELECT year(order_date)::INT AS year, category_name, customer_id, sum(line_total) AS total_revenue,
       sum(order_qty)::BIGINT AS total_quantity, count(DISTINCT sales_order_id) AS order_count,
       count(*) AS order_line_count
FROM ({SALES_VIEW_SQL}) WHERE category_name IS NOT NULL GROUP BY 1, 2, 3
"""


def category_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into price, volume and assortment effects."""
    return categories.price_and_volume_effects(SalesTables.in_folder(spark, data_dir))


CATEGORY_PRICE_VOLUME_SQL = f"""
WITH sold AS (
    SELECT category_name, product_id, year(order_date)::INT AS year, sum(line_total) AS r,
           sum(order_qty)::BIGINT AS q
    FROM ({SALES_VIEW_SQL})
    WHERE order_date IS NOT NULL AND category_name IS NOT NULL AND order_qty IS NOT NULL
      AND line_total IS NOT NULL
    GROUP BY 1, 2, 3
), earlier AS (SELECT category_name, product_id, year + 1 AS year, r AS r0, q AS q0 FROM sold)
SELECT category_name, year, sum(r) AS revenue, sum(r0) AS prev_revenue,
       sum(if(q > 0 AND q0 > 0, (q - q0) * r0 / q0, 0)) AS volume_effect,
       sum(if(q > 0 AND q0 > 0, (r * q0 - r0 * q) / q0, 0)) AS price_effect,
       sum(if(q > 0 AND q0 > 0, 0, coalesce(r, 0) - coalesce(r0, 0))) AS assortment_effect
FROM sold FULL JOIN earlier USING (category_name, product_id, year)
GROUP BY 1, 2 HAVING count(r) > 0 AND count(r0) > 0
"""
