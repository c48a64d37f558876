"""Deduplicating streams that emit each distinct record once, however late duplicates arrive."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesloom import schemas
from salesloom.operators import csv_exports, orders
from salesloom.sources.versioned import BatchPartitionedTable
from salesloom.streaming.job import Landing, StreamJob


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key in the first batch it appears in, with its count there as `copies`.

    `dropDuplicates` would send all duplicates of a record to the same task, whereas an aggregation
    combines them before the shuffle. `current_timestamp` is constant within a batch, even across
    replays, so a record is new exactly when its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.count("*").alias("copies"),
        )
        .filter("is_new")
        .drop("is_new")
    )


class HighValueAlerts(StreamJob):
    """Appends one alert for every distinct order version whose total exceeds a threshold."""

    _ALERT = schemas.order_header_schema(
        "sales_order_id", "modified_date", "customer_id", "total_due"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extracts: Landing,
        threshold: Decimal = orders.HIGH_VALUE_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._extracts = extracts
        self._threshold = threshold
        self._alerts = BatchPartitionedTable(spark, f"{folder}/alerts", self._ALERT)

    def stream(self) -> DataFrame:
        extracts_df = self._extracts.parquet(self.spark, schemas.ORDER_EXTRACT)
        return deduplicate_stream(
            orders.filter_total_above(extracts_df, self._threshold), self._ALERT.names
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class CsvOrderIngest(StreamJob):
    """Appends distinct (ID, date, total) rows from CSV files and quarantines malformed lines."""

    _ORDER = schemas.order_header_schema("sales_order_id", "order_date", "total_due")
    _FAULT = ("file_name", "line_text", "reason")
    _REJECTED = schemas.build_schema(
        **dict.fromkeys(_FAULT, schemas.TEXT), copies=LongType()
    )

    def __init__(self, spark: SparkSession, folder: str, files: Landing):
        super().__init__(spark, folder)
        self._files = files
        self._orders = BatchPartitionedTable(spark, f"{folder}/orders", self._ORDER)
        self._quarantine = BatchPartitionedTable(
            spark, f"{folder}/quarantine", self._REJECTED
        )

    def stream(self) -> DataFrame:
        parsed_df = csv_exports.parse_orders(
            self._files.lines(self.spark), check_customer=False
        )
        # Deduplicate valid rows on the three order columns only, rejected rows on file and text.
        is_rejected = F.col("reason") != csv_exports.LOADED
        records_df = parsed_df.withColumnRenamed("outcome", "reason").withColumns(
            {column: F.when(is_rejected, F.col(column)) for column in self._FAULT}
        )
        return deduplicate_stream(records_df, [*self._ORDER.names, *self._FAULT])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self._orders.append(batch_df.filter(F.isnull("reason")), batch_id)
            self._quarantine.append(batch_df.filter(F.isnotnull("reason")), batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self._orders.read()

    def quarantined(self) -> DataFrame:
        """Return malformed lines with their file name, rejection reason and count in that file."""
        return self._quarantine.read()
