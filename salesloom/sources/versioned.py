"""Parquet tables that support reads during writes and tolerate writer failures."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesloom.sources.files import FilePath


@dataclass(frozen=True)
class TableVersion:
    """A committed table version: its data directory, schema and commit metadata (`notes`)."""

    number: int
    folder: str
    schema: dict[str, Any]
    notes: dict[str, Any]


class VersionedTable:
    """A table updated by writing new data files, then a small commit file that references them.

    Readers use the latest commit, so they never see a partial write, and a writer may read the
    version it is replacing. Progress stored in a version's `notes` is committed atomically with
    the data. Only one writer at a time is supported. Old versions are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> TableVersion | None:
        return next(self.history(), None)

    def history(self) -> Iterator[TableVersion]:
        """Iterate over all committed versions, newest first. Commit files are read lazily."""
        return map(self.version, reversed(range(self._version_count())))

    def version(self, number: int) -> TableVersion | None:
        commit_file = self._record(number)
        return (
            TableVersion(**json.loads(commit_file.read_text()))
            if commit_file.exists()
            else None
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.require_latest()
        return self.scan(StructType.fromJson(version.schema), version.folder)

    def require_latest(self) -> TableVersion:
        if version := self.latest():
            return version
        raise FileNotFoundError(f"Nothing has been published in {self.path}")

    def publish(
        self, df: DataFrame, after: TableVersion | None, **metadata: Any
    ) -> TableVersion:
        """Stage `df` and commit it as the version following `after`."""
        return self.commit(self.stage(df), df.schema, after, **metadata)

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a new directory, invisible to readers until a commit references it."""
        folder = self.new_folder()
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def new_folder(self) -> str:
        """Return a unique data directory path, relative to the table root."""
        return f"data/{uuid.uuid4().hex}"

    def scan(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{f}" for f in folders]
        )

    def commit(
        self,
        folder: str,
        schema: StructType,
        after: TableVersion | None,
        **metadata: Any,
    ) -> TableVersion:
        """Commit staged data. Fails if another version has been committed since `after`."""
        version = TableVersion(
            after.number + 1 if after else 0, folder, schema.jsonValue(), metadata
        )
        self._record(version.number).create_atomically(json.dumps(asdict(version)))
        return version

    def _version_count(self) -> int:
        """Count the contiguous versions by exponential search, to avoid listing a growing log."""
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda n: not self._record(n).exists()
        )

    def _record(self, number: int) -> FilePath:
        return FilePath(self.spark, f"{self.path}/_versions/{number:010}.json")


class BatchPartitionedTable:
    """A Parquet table that a stream appends to, with one partition per micro-batch.

    Appends are idempotent: a batch replayed after a restart overwrites its own partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self.path = path
        FilePath(spark, path).make_folder()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch to its partition and return a DataFrame that reads that partition."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        df.select(self._schema.names).write.parquet(partition_path, mode="overwrite")
        return self._spark.read.schema(self._schema).parquet(partition_path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        paths = (
            [partition_path] if FilePath(self._spark, partition_path).exists() else []
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read(self, before_batch: int | None = None) -> DataFrame:
        partitioned_schema = StructType(
            [*self._schema, StructField("batch_id", LongType())]
        )
        df = self._spark.read.schema(partitioned_schema).parquet(self.path)
        if before_batch is not None:
            df = df.filter(F.col("batch_id") < before_batch)
        return df.drop("batch_id")
