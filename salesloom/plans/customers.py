"""Queries on customer spend and retention."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import customers
from salesloom.sources.tables import SalesTables, read_table

ATTRIBUTABLE_ORDERS_SQL = """
SELECT * FROM order_header WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` customers by total spend."""
    return customers.top_spenders(read_table(spark, data_dir, "order_header"), count)


TOP_CUSTOMERS_SQL = """
SELECT customer_id, sum(total_due)::DECIMAL(29, 4) AS total_spent, count(*) AS order_count
FROM order_header GROUP BY 1
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST LIMIT 10
"""


def customer_rank_by_year(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each year's top `count` customers by revenue, including ties."""
    return customers.top_spenders_by_year(
        read_table(spark, data_dir, "order_header"), count
    )


CUSTOMER_RANK_BY_YEAR_SQL = """
SELECT *, rank() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST)::INT AS rank
FROM (
    SELECT year(order_date)::INT AS year, customer_id,
           sum(total_due)::DECIMAL(29, 4) AS total_revenue
    FROM order_header GROUP BY 1, 2
)
QUALIFY rank <= 10
"""


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and order metrics per customer, including customers with no orders."""
    tables = SalesTables.in_folder(spark, data_dir)
    return customers.spend_by_customer(tables["sales_customer"], tables["order_header"])


SALES_BY_CUSTOMER_SQL = """
SELECT customer_id, person_id, store_id, count(sales_order_id) AS order_count,
       coalesce(sum(total_due), 0)::DECIMAL(29, 4) AS total_spent,
       avg(total_due) AS avg_order_value, max(order_date) AS last_order_date
FROM sales_customer LEFT JOIN order_header USING (customer_id) GROUP BY 1, 2, 3
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(read_table(spark, data_dir, "order_header"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM ({ATTRIBUTABLE_ORDERS_SQL}) GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(total_due)::DECIMAL(29, 4) AS total_revenue
FROM ({ATTRIBUTABLE_ORDERS_SQL}) JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative spend."""
    return customers.order_gaps(read_table(spark, data_dir, "order_header"))


CUSTOMER_ORDER_GAPS_SQL = f"""
SELECT sales_order_id, customer_id, order_date, row_number() OVER history AS order_no,
       (order_date::DATE - lag(order_date::DATE) OVER history)::INT AS days_since_previous,
       (sum(coalesce(total_due, 0)) OVER history)::DECIMAL(29, 4) AS spent_so_far
FROM ({ATTRIBUTABLE_ORDERS_SQL})
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, sales_order_id)
"""


def customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue concentration by customer spend decile."""
    return customers.revenue_deciles(read_table(spark, data_dir, "order_header"))


CUSTOMER_REVENUE_DECILES_SQL = """
WITH spenders AS (
    SELECT customer_id, coalesce(sum(total_due), 0)::DECIMAL(29, 4) AS spent
    FROM order_header WHERE customer_id IS NOT NULL GROUP BY 1
), placed AS (
    SELECT spent, row_number() OVER (ORDER BY spent DESC, customer_id) AS place,
           count(*) OVER () AS n, sum(spent) OVER () AS overall
    FROM spenders
)
SELECT (1 + 10 * (place - 1) // n)::INT AS decile, count(*) AS customers,
       sum(spent)::DECIMAL(29, 4) AS total_revenue, min(spent) AS min_spent,
       max(spent) AS max_spent, sum(spent) / nullif(max(overall), 0) AS revenue_share
FROM placed GROUP BY 1
"""
