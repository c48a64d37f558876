"""Streaming jobs over order lines: category sales, and a join with separately arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom import schemas
from salesloom.operators import categories, line_sums
from salesloom.operators.hot_keys import join_many_to_one
from salesloom.operators.key_ranges import prune_by_key_ranges
from salesloom.sources.tables import SalesTables
from salesloom.sources.versioned import BatchPartitionedTable, VersionedTable
from salesloom.streaming.job import Landing, StreamJob

_JOIN_KEY = "sales_order_id"


class CategorySales(StreamJob):
    """Incrementally updates monthly category sales from streamed lines and static orders and products.

    Each micro-batch is joined and aggregated as a batch query, which can isolate a skewed order key
    and prune most of the order table; a stateful streaming query could do neither. The aggregates
    are merged into the published version, which records its last batch ID so replays are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lines: Landing, tables: SalesTables
    ):
        super().__init__(spark, folder)
        self._lines = lines
        self._tables = tables
        self._sums = VersionedTable(spark, f"{folder}/category_sales")

    def stream(self) -> DataFrame:
        lines = self._lines.parquet(self.spark, schemas.ORDER_DETAIL)
        return lines.select(_JOIN_KEY, "product_id", "order_qty", "line_total")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest_version = self._sums.latest()
        if latest_version and latest_version.notes["batch_id"] >= batch_id:
            return
        summary = self._summarize(
            batch, prune_by_key_ranges(self._tables["order_header"], batch, _JOIN_KEY)
        )
        if latest_version:
            combined = summary.unionByName(self._sums.read(latest_version))
            summary = line_sums.merge_summaries(combined, *categories.MONTH_KEY)
        self._sums.publish(summary, after=latest_version, batch_id=batch_id)

    def result(self) -> DataFrame:
        if latest_version := self._sums.latest():
            return categories.format_monthly_report(self._sums.read(latest_version))
        empty_lines = self.spark.createDataFrame([], schemas.ORDER_DETAIL)
        return categories.sales_by_month(
            self._tables.replacing(order_detail=empty_lines)
        )

    def _summarize(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        tables = self._tables.replacing(order_detail=lines, order_header=orders)
        return line_sums.summarize_by_category(tables, "year", "month")


class OrderLineJoin(StreamJob):
    """Enriches each line with its order's date and customer, regardless of which arrives first.

    Without a watermark, a stream-stream join would keep every line in state forever and send all
    lines of one order to a single task. This job instead appends the orders to a table and joins
    each micro-batch of lines against it. Unmatched lines are carried over to the next batch
    indefinitely, and are not read again once matched. Each order must arrive exactly once.
    """

    _ORDER = schemas.order_header_schema(_JOIN_KEY, "order_date", "customer_id")
    _LINE = schemas.order_detail_schema(
        "sales_order_detail_id", _JOIN_KEY, "product_id", "order_qty", "line_total"
    )
    _MATCH = StructType([*_LINE, *_ORDER.fields[1:]])

    def __init__(
        self, spark: SparkSession, folder: str, orders: Landing, lines: Landing
    ):
        super().__init__(spark, folder)
        self._order_files = orders
        self._line_files = lines
        self._orders = BatchPartitionedTable(
            spark, f"{folder}/orders_seen", self._ORDER
        )
        self._waiting = BatchPartitionedTable(
            spark, f"{folder}/lines/state=waiting", self._LINE
        )
        self._matches = BatchPartitionedTable(
            spark, f"{folder}/lines/state=matched", self._MATCH
        )

    def stream(self) -> DataFrame:
        orders = self._order_files.parquet(self.spark, self._ORDER)
        lines = self._line_files.parquet(self.spark, self._LINE)
        return (
            orders.withColumn("is_order", F.lit(True))
            .unionByName(
                lines.withColumn("is_order", F.lit(False)), allowMissingColumns=True
            )
            .filter(F.isnotnull(_JOIN_KEY))
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_orders = self._orders.append(batch.filter("is_order"), batch_id)
        new_lines = batch.filter("NOT is_order").select(self._LINE.names)
        orders = prune_by_key_ranges(
            self._orders.read(before_batch=batch_id + 1), new_lines, _JOIN_KEY
        )
        pending_lines = self._waiting.read_batch(batch_id - 1)

        # Partitioning by `state` lets a single join pass and write populate both tables.
        matched_state = F.lit("matched").alias("state")
        lines = (
            join_many_to_one(
                new_lines, orders.select("*", matched_state), _JOIN_KEY, "left"
            )
            .unionByName(
                join_many_to_one(
                    pending_lines,
                    new_orders.select("*", matched_state),
                    _JOIN_KEY,
                    "left",
                )
            )
            .fillna({"state": "waiting"})
            .withColumn("batch_id", F.lit(batch_id))
        )
        writer = lines.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            f"{self.folder}/lines", "overwrite", partitionBy=["state", "batch_id"]
        )

    def result(self) -> DataFrame:
        return self._matches.read()
