"""Queries on product sales and inventory."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs import marts
from salesloom.operators import hierarchy, inventory, line_sums, products
from salesloom.plans.lines import ORDER_LINES_SQL, SALES_VIEW_SQL
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables


def top_products(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the top products by revenue, with category, units, line count and average price."""
    tables = SalesTables.in_folder(spark, data_dir)
    return products.best_sellers(line_sums.summarize_by_product(tables), tables, count)


TOP_PRODUCTS_SQL = f"""
SELECT product_name, category_name, sum(line_total) AS total_revenue,
       sum(order_qty)::BIGINT AS total_quantity, count(*) AS order_count,
       avg(unit_price) AS avg_unit_price
FROM ({SALES_VIEW_SQL}) WHERE category_name IS NOT NULL GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST, category_name LIMIT 50
"""


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue per category and year, including ties."""
    return products.best_sellers_per_category(
        SalesTables.in_folder(spark, data_dir), count
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT *,
       rank() OVER (PARTITION BY year, category_name ORDER BY total_revenue DESC NULLS LAST)::INT
           AS rank
FROM (
    SELECT year(order_date)::INT AS year, category_name, product_id, product_name,
           sum(line_total) AS total_revenue
    FROM ({SALES_VIEW_SQL}) WHERE category_name IS NOT NULL GROUP BY 1, 2, 3, 4
)
QUALIFY rank <= 10
"""


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product name."""
    tables = SalesTables.in_folder(spark, data_dir)
    return products.units_by_name(tables["order_detail"], tables["product"])


PRODUCT_UNITS_SQL = """
SELECT name AS product_name, sum(order_qty)::BIGINT AS total_quantity
FROM order_detail JOIN product USING (product_id) GROUP BY 1
"""


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, units, order count, average price and category share per product."""
    tables = SalesTables.in_folder(spark, data_dir)
    return marts.publish_product_performance(tables, Lake.scratch(spark))


PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_id, product_name, category_name, sum(line_total) AS total_revenue,
       sum(order_qty)::BIGINT AS total_quantity, count(DISTINCT sales_order_id) AS order_count,
       avg(unit_price) AS avg_unit_price,
       sum(line_total) / nullif(sum(sum(line_total)) OVER (PARTITION BY category_name), 0)
           AS category_share
FROM ({SALES_VIEW_SQL}) WHERE product_id IN (SELECT product_id FROM product) GROUP BY 1, 2, 3
"""


def product_margin_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin per product and year from line revenue and standard cost."""
    return products.margin_by_year(SalesTables.in_folder(spark, data_dir))


PRODUCT_MARGIN_BY_YEAR_SQL = f"""
SELECT product_id, year(order_date)::INT AS year,
       sum(line_total) FILTER (costed) AS total_revenue,
       (sum(order_qty * standard_cost) FILTER (costed))::DECIMAL(38, 6) AS total_cost,
       total_revenue - total_cost AS margin,
       100 * margin / nullif(total_revenue, 0) AS margin_percent,
       count(*) FILTER (NOT costed) AS uncosted_lines
FROM (
    SELECT *, line_total + order_qty + standard_cost IS NOT NULL AS costed
    FROM ({ORDER_LINES_SQL}) JOIN product USING (product_id)
)
GROUP BY 1, 2
"""


def product_abc_classes(
    spark: SparkSession, data_dir: str, a_limit: float = 0.80, b_limit: float = 0.95
) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share to prioritize inventory."""
    return products.abc_classes(
        SalesTables.in_folder(spark, data_dir), a_limit, b_limit
    )


PRODUCT_ABC_CLASSES_SQL = f"""
WITH earning AS (
    SELECT product_id, sum(line_total) AS total_revenue
    FROM ({ORDER_LINES_SQL}) JOIN product USING (product_id)
    GROUP BY 1 HAVING total_revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank, sum(total_revenue) OVER () AS overall,
           sum(total_revenue) OVER best_first - total_revenue AS ahead
    FROM earning WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT product_id, total_revenue, rank, (ahead + total_revenue) / overall AS cumulative_share,
       CASE WHEN 100 * ahead < 80 * overall THEN 'A'
            WHEN 100 * ahead < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def product_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales at the product, subcategory, category and grand total levels."""
    return hierarchy.totals(SalesTables.in_folder(spark, data_dir))


PRODUCT_HIERARCHY_TOTALS_SQL = f"""
WITH linked AS (
    SELECT l.*, p.product_id AS p_id, p.name AS p_name, s.product_subcategory_id AS s_id,
           s.name AS s_name, c.product_category_id AS c_id, c.name AS c_name
    FROM ({ORDER_LINES_SQL}) l
    LEFT JOIN product p ON p.product_id = l.product_id
    LEFT JOIN product_subcategory s ON s.product_subcategory_id = p.product_subcategory_id
    LEFT JOIN product_category c ON c.product_category_id = s.product_category_id
), nodes AS (
    SELECT 'product' AS level, p_id AS node_id, p_name AS node_name, * FROM linked
    UNION ALL SELECT 'subcategory', s_id, s_name, * FROM linked
    UNION ALL SELECT 'category', c_id, c_name, * FROM linked
    UNION ALL SELECT 'all', NULL, NULL, * FROM linked
)
SELECT level, node_id, node_name, sum(line_total) AS total_revenue,
       sum(order_qty)::BIGINT AS total_quantity, count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM nodes GROUP BY 1, 2, 3
"""


def inventory_cover(
    spark: SparkSession, data_dir: str, period_days: int = 365
) -> DataFrame:
    """Compute days of cover per product from recent sales to reveal shortages and unsold stock."""
    return inventory.days_of_cover(SalesTables.in_folder(spark, data_dir), period_days)


INVENTORY_COVER_SQL = f"""
WITH stock AS (
    SELECT product_id, sum(quantity) AS units FROM product_inventory GROUP BY 1
), sold AS (
    SELECT product_id, sum(order_qty) AS units FROM ({ORDER_LINES_SQL})
    WHERE (SELECT max(order_date)::DATE FROM order_header) - order_date::DATE < 365 GROUP BY 1
)
SELECT product_id, name AS product_name, coalesce(stock.units, 0)::BIGINT AS on_hand,
       coalesce(sold.units, 0)::BIGINT AS units_sold,
       CASE WHEN units_sold > 0 THEN 365 * on_hand / units_sold END AS days_of_cover
FROM product LEFT JOIN stock USING (product_id) LEFT JOIN sold USING (product_id)
"""


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units on hand and inventory value per location and category."""
    return inventory.value(SalesTables.in_folder(spark, data_dir))


INVENTORY_VALUE_SQL = """
SELECT location_id, c.name AS category_name, count(*) AS products,
       count(*) FILTER (quantity <= 0) AS out_of_stock, sum(quantity)::BIGINT AS on_hand,
       sum(quantity * standard_cost) AS stock_value
FROM product_inventory
LEFT JOIN product USING (product_id)
LEFT JOIN product_subcategory USING (product_subcategory_id)
LEFT JOIN product_category c USING (product_category_id)
GROUP BY 1, 2
"""
