"""Bucketed Parquet tables for shuffle-free joins and aggregations on the bucket key."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom.functions.sql_text import identifier, quote_literal
from salesloom.operators.lookups import scanned_bytes
from salesloom.session import shuffle_partitions
from salesloom.sources.files import FilePath

# On-disk size. A join task sorts one bucket from each side, at ten times this size in memory.
TARGET_BUCKET_BYTES = 16 * 2**20
MIN_BUCKETS = 8
# The largest power of two that Spark allows by default.
MAX_BUCKETS = 2**16


def estimate_bucket_count(df: DataFrame) -> int:
    """Return a power-of-two bucket count based on input size, or shuffle partitions if unknown."""
    size = scanned_bytes(df)
    estimate = (
        shuffle_partitions(df.sparkSession)
        if size is None
        else size // TARGET_BUCKET_BYTES + 1
    )
    return min(max(2 ** (estimate - 1).bit_length(), MIN_BUCKETS), MAX_BUCKETS)


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets hashed by `key`, with each file sorted by `sort_by`."""

    key: str
    sort_by: str
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory as bucketed Parquet.

        Rows are rebalanced by bucket ID first, so the file count does not grow with input tasks.
        Adaptive query execution splits a skewed bucket, e.g. from a hot key, across several tasks.
        """
        spark = df.sparkSession
        temp_name = _temp_table_name()
        bucket_id_df = df.withColumn(
            temp_name, F.pmod(F.hash(self.key), F.lit(self.count))
        )
        writer = (
            bucket_id_df.hint("rebalance", temp_name)
            .drop(temp_name)
            .write.bucketBy(self.count, self.key)
        )
        location = FilePath(spark, path).absolute
        writer.sortBy(self.sort_by).saveAsTable(
            temp_name, format="parquet", path=location
        )
        spark.sql(f"DROP TABLE {temp_name}")

    def register(
        self, spark: SparkSession, name: str, path: str, schema: StructType
    ) -> None:
        """Register the files at `path` as catalog table `name`, replacing any existing table."""
        spark.sql(f"DROP TABLE IF EXISTS {identifier(name)}")
        self._create(spark, name, path, schema)

    def scan(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read via a temporary table, since Spark only gets bucket metadata from the catalog."""
        table_name = _temp_table_name()
        self._create(spark, table_name, path, schema)
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _create(
        self, spark: SparkSession, name: str, path: str, schema: StructType
    ) -> None:
        spark.sql(
            f"CREATE TABLE {identifier(name)} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({identifier(self.key)}) SORTED BY ({identifier(self.sort_by)})"
            f" INTO {self.count} BUCKETS LOCATION {quote_literal(FilePath(spark, path).absolute)}"
        )


def _temp_table_name() -> str:
    """Return a unique name for a temporary external table. Dropping one keeps its files."""
    return f"salesloom_buckets_{uuid.uuid4().hex}"
