"""Streaming jobs over order extracts: order upserts, monthly revenue and data quality metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from salesloom import schemas
from salesloom.operators import versions
from salesloom.sources.order_store import OrderStore
from salesloom.sources.versioned import BatchPartitionedTable, VersionedTable
from salesloom.streaming.job import Landing, StreamJob


class OrderUpsert(StreamJob):
    """Upserts incoming extracts into a stored order table, using that table's full schema.

    The merge is idempotent: previously merged rows never supersede the stored ones, so a replayed
    batch publishes no new version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, extracts: Landing, store: OrderStore
    ):
        super().__init__(spark, folder)
        self._extracts = extracts
        self._store = store

    def stream(self) -> DataFrame:
        schema = StructType.fromJson(self._store.require_latest().schema)
        return self._extracts.parquet(self.spark, schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._store.merge(batch)

    def result(self) -> DataFrame:
        return self._store.read()


class MonthlyRevenue(StreamJob):
    """Maintains monthly order counts and revenue as updates change order totals and dates.

    The job stores the date and total of each order's current version. An applied update retracts
    the previous values and adds the new ones, so no full re-aggregation is needed. The totals
    record the order table version they reflect, and catch up from that version after a restart.
    """

    def __init__(
        self, spark: SparkSession, folder: str, extracts: Landing, full_load: DataFrame
    ):
        super().__init__(spark, folder)
        self._extracts = extracts
        self._orders = OrderStore(spark, f"{folder}/order_amounts")
        self._totals = VersionedTable(spark, f"{folder}/monthly_revenue")
        if not self._totals.latest():
            initial_version = self._orders.load_in_full(
                full_load.select(
                    versions.KEY, "modified_date", *versions.REPLACED_COLUMNS
                )
            )
            totals = versions.monthly_totals(self._orders.read(initial_version))
            self._totals.publish(
                totals, after=None, order_version=initial_version.number
            )

    def stream(self) -> DataFrame:
        extracts = self._extracts.parquet(self.spark, schemas.ORDER_EXTRACT)
        return extracts.select(
            versions.KEY, *versions.VERSION_COLUMNS, *versions.REPLACED_COLUMNS
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        order_version = self._orders.merge(batch)
        totals_version = self._totals.require_latest()
        if totals_version.notes["order_version"] < order_version.number:
            changes = self._orders.changes_between(
                totals_version.notes["order_version"], order_version
            )
            totals = versions.update_monthly_totals(
                self._totals.read(totals_version), changes
            )
            self._totals.publish(
                totals, after=totals_version, order_version=order_version.number
            )

    def result(self) -> DataFrame:
        return self._totals.read().select(
            "year", "month", "order_count", "monthly_revenue"
        )


class ExtractQuality(StreamJob):
    """Counts duplicate, incomplete, negative-total and late rows per extract date.

    A duplicate may arrive in any later batch, so each batch's counts per order and extract are
    appended to a ledger table. Only the batch's date range is then recomputed from the ledger.
    """

    _COUNTS = ("row_count", "null_rows", "negative_rows", "late_rows")
    _LEDGER = schemas.build_schema(
        extract_date=DateType(),
        extracted_at=schemas.TIME,
        sales_order_id=schemas.ID,
        **dict.fromkeys(_COUNTS, LongType()),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extracts: Landing,
        late_threshold: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, folder)
        self._extracts = extracts
        self._late_after = late_threshold
        self._ledger = BatchPartitionedTable(spark, f"{folder}/ledger", self._LEDGER)
        self._days = VersionedTable(spark, f"{folder}/extract_quality")

    def stream(self) -> DataFrame:
        is_late = F.col("extracted_at") > F.col("modified_date") + F.lit(
            self._late_after
        )
        return self._extracts.parquet(self.spark, schemas.ORDER_EXTRACT).select(
            F.to_date("extracted_at").alias("extract_date"),
            "extracted_at",
            "sales_order_id",
            F.lit(True).alias("row_count"),
            F.expr(
                "order_date IS NULL OR customer_id IS NULL OR total_due IS NULL AS null_rows"
            ),
            F.expr("total_due < 0 AS negative_rows"),
            is_late.alias("late_rows"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = batch.groupBy(
            "extract_date", "extracted_at", "sales_order_id"
        ).agg(*[F.count_if(flag).alias(flag) for flag in self._COUNTS])
        new_entries = self._ledger.append(batch_counts, batch_id)
        min_date, max_date = new_entries.agg(
            F.min("extract_date"), F.max("extract_date")
        ).first()
        if min_date is None:
            return
        in_date_range = F.col("extract_date").between(
            min_date.isoformat(), max_date.isoformat()
        )
        daily_metrics = self._per_day(self._ledger.read().filter(in_date_range))
        if latest_version := self._days.latest():
            daily_metrics = daily_metrics.unionByName(
                self._days.read(latest_version).filter(~in_date_range)
            )
        self._days.publish(daily_metrics.repartition(1), after=latest_version)

    def result(self) -> DataFrame:
        latest_version = self._days.latest()
        return (
            self._days.read(latest_version)
            if latest_version
            else self._per_day(self._ledger.read())
        )

    def _per_day(self, ledger: DataFrame) -> DataFrame:
        row_count, *issue_counts = [F.sum(name).alias(name) for name in self._COUNTS]
        duplicate_count = F.sum("row_count") - F.count_distinct(
            "sales_order_id", "extracted_at"
        )
        return ledger.groupBy("extract_date").agg(
            row_count, duplicate_count.alias("duplicate_rows"), *issue_counts
        )
