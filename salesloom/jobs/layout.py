"""Jobs that rewrite tables into other physical layouts and file formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.jobs.steps import step
from salesloom.sources import text_files
from salesloom.sources.buckets import BucketSpec
from salesloom.sources.lake import Lake

ORDERS_BY_CUSTOMER_TABLE = "order_header_by_customer"


@step("Bucketed table")
def save_bucketed(
    frame: DataFrame,
    lake: Lake,
    name: str,
    bucket_by: str,
    sort_by: str,
    buckets: int = 10,
) -> None:
    """Create or overwrite the bucketed catalog table `name` in the processed zone from `frame`."""
    bucket_spec = BucketSpec(bucket_by, sort_by, buckets)
    path = lake.processed.publish_as(frame, name, bucket_spec.write)
    bucket_spec.register(frame.sparkSession, name, path, frame.schema)


def read_bucketed(
    spark: SparkSession, name: str, split_buckets: bool = False
) -> DataFrame:
    """Read a table from `save_bucketed`. Joins and aggregations on its bucket key avoid a shuffle.

    Parallelism is limited to one task per bucket. `split_buckets` lifts that limit at the cost of
    a shuffle; use it if there are too few buckets or a hot key causes skew.
    """
    df = spark.table(name)
    return df.hint("rebalance") if split_buckets else df


def bucket_by_customer(
    orders: DataFrame, lake: Lake, buckets: int = 10, split_buckets: bool = False
) -> DataFrame:
    """Save the orders bucketed by customer and sorted by date, and read that table back."""
    save_bucketed(
        orders, lake, ORDERS_BY_CUSTOMER_TABLE, "customer_id", "order_date", buckets
    )
    return read_bucketed(orders.sparkSession, ORDERS_BY_CUSTOMER_TABLE, split_buckets)


@step("Files by customer")
def group_files_by_customer(
    orders: DataFrame, lake: Lake, files: int = 10
) -> DataFrame:
    """Repartition the orders into at most `files` files, co-locating each customer's orders.

    Returns the order count, file count and file name per customer. One task writes each file, so
    the largest customer sets a lower bound on the run time; `save_bucketed` has no such limit.
    """
    published_df = lake.processed.publish(
        orders.repartition(files, "customer_id"), "orders_by_customer"
    )
    return (
        published_df.groupBy(
            "customer_id", F.col("_metadata.file_name").alias("file_name")
        )
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("order_count"),
            F.count("*").alias("file_count"),
            F.min("file_name").alias("file_name"),
        )
    )


@step("CSV export")
def export_csv(table: DataFrame, name: str, lake: Lake) -> DataFrame:
    """Export a full table in parallel to `<name>_export` in the raw zone, and read it back."""
    path = lake.raw.publish_as(table, f"{name}_export", text_files.write_csv)
    return text_files.read_csv(table.sparkSession, path, table.schema)
