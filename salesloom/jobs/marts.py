"""Data mart jobs for dashboards and analysts. Each publishes one table and reads it back."""

from pyspark.sql import DataFrame

from salesloom.jobs.steps import step
from salesloom.operators import categories, clustering, estimates, products, rfm
from salesloom.sources.lake import Lake
from salesloom.sources.tables import SalesTables


@step("Current orders")
def publish_orders(tables: SalesTables, lake: Lake) -> DataFrame:
    """Publish the orders as a plain Parquet table for tools that cannot read incremental loads."""
    return lake.processed.publish(tables["order_header"], "orders")


@step("Dashboard mart")
def publish_dashboard_sales(tables: SalesTables, lake: Lake) -> DataFrame:
    """Publish sales by year, category and customer, partitioned on the dashboard's year filter."""
    sales_df = categories.sales_by_year_and_customer(tables)
    return lake.analytics.publish(sales_df, "dashboard_sales", partition_by=["year"])


@step("Product performance")
def publish_product_performance(tables: SalesTables, lake: Lake) -> DataFrame:
    """Publish revenue, units, order count, average price and category share per product sold."""
    return lake.analytics.publish(products.performance(tables), "product_performance")


@step("Customer segmentation")
def publish_customer_segments(tables: SalesTables, lake: Lake) -> DataFrame:
    """Publish the RFM metrics, scores and segment of each customer with orders."""
    return lake.analytics.publish(
        rfm.assign_segments(tables["order_header"]), "customer_segments"
    )


@step("Customer clustering")
def publish_customer_clusters(
    tables: SalesTables, lake: Lake, k: int = 5, seed: int = 1
) -> DataFrame:
    """Publish the RFM metrics and k-means cluster of each customer with orders."""
    clusters_df = clustering.assign_clusters(
        rfm.compute_metrics(tables["order_header"]), k, seed
    )
    return lake.analytics.publish(clusters_df, "customer_clusters")


@step("Customer sketches")
def publish_customer_sketches(tables: SalesTables, lake: Lake) -> DataFrame:
    """Publish monthly sketches to count customers over any month range without scanning orders."""
    sketches_df = estimates.monthly_customer_sketches(tables["order_header"])
    return lake.analytics.publish(sketches_df, "monthly_customer_sketches")
