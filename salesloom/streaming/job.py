"""Shared streaming job infrastructure: landing directories, checkpoints and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from salesloom.sources.text_files import read_lines

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Landing:
    """A landing directory for fully written files, with a limit on files per micro-batch."""

    folder: str
    files_per_batch: int = 1000

    @classmethod
    def of_table(cls, data_dir: str, table_name: str) -> Self:
        """Create a source that reads an existing table's files in place, for backfills."""
        return cls(f"{data_dir}/{{{table_name},{table_name}.parquet}}")

    def parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self._reader(spark).schema(schema).parquet(self.folder)

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_lines(self._reader(spark), self.folder)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark skips files more than a week older than the newest file it has seen.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="9999d"
        )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs in `folder`.

    On restart, Spark replays the micro-batch that was in progress. `apply_batch` must therefore
    be idempotent, no matter where the previous attempt failed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `apply_batch`."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` (e.g. '5 minutes'), or process all available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.foreachBatch(self.apply_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so a temporary override is enough.
        with _override_session_conf(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process the files that have landed since the last run, and return the output."""
        self.start().awaitTermination()
        return self.result()


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
