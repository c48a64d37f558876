"""Queries on revenue over time."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import revenue
from salesloom.sources.tables import read_table


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average order value, order count and distinct customers per year."""
    return revenue.yearly_overview(read_table(spark, data_dir, "order_header"))


SALES_BY_YEAR_SQL = """
SELECT year(order_date)::INT AS year, sum(total_due)::DECIMAL(29, 4) AS total_revenue,
       avg(total_due) AS avg_order_value, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM order_header GROUP BY 1
"""


def sales_by_year_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly overview without the distinct customer count, avoiding a large shuffle."""
    return revenue.yearly_totals(read_table(spark, data_dir, "order_header"))


SALES_BY_YEAR_BASIC_SQL = (
    f"SELECT * EXCLUDE (unique_customers) FROM ({SALES_BY_YEAR_SQL})"
)


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the summary report's four metrics from the yearly overview."""
    return revenue.headline_metrics(sales_by_year(spark, data_dir))


SUMMARY_METRICS_SQL = f"""
SELECT coalesce(sum(total_revenue), 0)::DECIMAL(29, 4) AS total_revenue,
       coalesce(sum(order_count), 0)::BIGINT AS total_orders,
       coalesce(max(unique_customers), 0) AS unique_customers,
       coalesce(avg(avg_order_value), 0) AS avg_order_value
FROM ({SALES_BY_YEAR_SQL})
"""


def summary_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four summary metrics with an exact customer count and average order value."""
    return revenue.exact_headline_metrics(read_table(spark, data_dir, "order_header"))


SUMMARY_METRICS_EXACT_SQL = """
SELECT coalesce(sum(total_due), 0)::DECIMAL(29, 4) AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       coalesce(avg(total_due), 0) AS avg_order_value
FROM order_header
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each month that has orders."""
    return revenue.monthly(read_table(spark, data_dir, "order_header"))


MONTHLY_REVENUE_SQL = """
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
       sum(total_due)::DECIMAL(29, 4) AS monthly_revenue
FROM order_header WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its percentage growth over the previous month with orders."""
    return revenue.with_monthly_growth(monthly_revenue(spark, data_dir))


MOM_GROWTH_SQL = f"""
SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
       100 * (monthly_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) AS mom_growth
FROM ({MONTHLY_REVENUE_SQL})
"""


def salesperson_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by yearly revenue and compute their year-over-year growth."""
    return revenue.salesperson_yearly_revenue(
        read_table(spark, data_dir, "order_header")
    )


SALESPERSON_YEAR_GROWTH_SQL = """
WITH totals AS (
    SELECT sales_person_id, year(order_date)::INT AS year,
           sum(total_due)::DECIMAL(29, 4) AS total_revenue, count(*) AS order_count
    FROM order_header WHERE sales_person_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT t.*, rank() OVER (PARTITION BY t.year ORDER BY t.total_revenue DESC NULLS LAST)::INT AS rank,
       p.total_revenue AS prev_year_revenue,
       100 * (t.total_revenue - p.total_revenue) / nullif(p.total_revenue, 0) AS yoy_growth
FROM totals t LEFT JOIN totals p ON p.sales_person_id = t.sales_person_id AND p.year = t.year - 1
"""


def daily_rolling_sales(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Return daily orders and revenue, plus rolling revenue and customers over `window_days`."""
    return revenue.daily_rolling_metrics(
        read_table(spark, data_dir, "order_header"), window_days
    )


DAILY_ROLLING_SALES_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date::DATE), max(order_date), INTERVAL 1 DAY))::DATE
        AS sales_date
    FROM order_header
), reach AS (
    SELECT order_date::DATE + age::INT AS sales_date, age, customer_id, total_due
    FROM order_header, range(30) AS ages (age)
)
SELECT sales_date, count(*) FILTER (age = 0) AS order_count,
       coalesce(sum(total_due) FILTER (age = 0), 0)::DECIMAL(29, 4) AS revenue,
       coalesce(sum(total_due), 0)::DECIMAL(29, 4) AS rolling_revenue,
       count(DISTINCT customer_id) AS active_customers
FROM calendar LEFT JOIN reach USING (sales_date) GROUP BY 1
"""
