"""Data lake zones of named Parquet tables, with staged writes and read-back verification."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom.functions.sql_text import identifier
from salesloom.scratch import new_scratch_path
from salesloom.sources.files import FilePath

log = logging.getLogger(__name__)

_OUTPUT_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
# Everything a Spark write produces: part files, markers, checksums and partition directories.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,*=*}"

Writer = Callable[[DataFrame, str], None]


class VerificationError(RuntimeError):
    """The data read back does not match the data written."""


@dataclass(frozen=True)
class Zone:
    """A data lake directory with one subdirectory per table."""

    root: str

    def path(self, name: str) -> str:
        """Return an output's path, rejecting names that point to the zone root or outside it."""
        if not _OUTPUT_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Not a valid output name: {name!r}")
        return f"{self.root.rstrip('/')}/{name}"

    def check_replaceable(self, df: DataFrame, name: str) -> None:
        """Raise if the output contains files not written by Spark, or files that `df` reads."""
        path = self.path(name)
        output_dir = FilePath(df.sparkSession, path)
        if not output_dir.exists():
            return
        if not output_dir.holds_only(_SPARK_OUTPUT_GLOB):
            raise FileExistsError(
                f"Cannot replace {path}: it holds files that no job wrote"
            )
        if _reads_from(df, output_dir):
            raise ValueError(f"Cannot replace {path} with rows that are read from it")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(resolve_read_path(spark, self.path(name)))

    def publish(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to staging, then replace the table and return a DataFrame that reads it."""
        with PublishTransaction(df.sparkSession, self) as transaction:
            transaction.write(df, name, partition_by)
        return transaction.published(name)

    def publish_verified(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        checksum: bool = True,
    ) -> DataFrame:
        """Like `publish`, but verify the staged files before replacing the table."""
        with PublishTransaction(df.sparkSession, self) as transaction:
            transaction.write_verified(df, name, partition_by, checksum)
        return transaction.published(name)

    def publish_as(self, df: DataFrame, name: str, writer: Writer) -> str:
        """Like `publish`, but write the files with a custom `writer` and return the output path."""
        with PublishTransaction(df.sparkSession, self) as transaction:
            writer(df, transaction.reserve(df, name))
        return self.path(name)


class PublishTransaction:
    """Stages table writes and publishes them all to a zone when the `with` block succeeds.

    If the block fails, staged data is deleted and all tables are left unchanged. A replaced table
    is not deleted: it moves to `.previous/<name>` in the zone, then to `.superseded` the next time.
    """

    def __init__(self, spark: SparkSession, zone: Zone):
        self._spark, self._zone = spark, zone
        self._drafts = f"{zone.root}/.draft-{uuid.uuid4().hex}"
        self._schemas: dict[str, StructType] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if not exc_type:
                for name in self._schemas:
                    self._switch(name)
        finally:
            FilePath(self._spark, self._drafts).remove()

    def reserve(self, df: DataFrame, name: str) -> str:
        """Add a table to the transaction and return the staging path to write `df` to."""
        self._zone.check_replaceable(df, name)
        self._schemas[name] = df.schema
        return f"{self._drafts}/{name}"

    def write(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to staging. The returned DataFrame is only valid in the `with` block."""
        staging_path = self.reserve(df, name)
        df.write.parquet(staging_path, partitionBy=list(partition_by))
        return self._scan(name, staging_path)

    def write_verified(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        checksum: bool = True,
    ) -> None:
        """Write a table to staging, read it back, and raise if it does not match the input.

        Input metrics are observed during the write, so `df` is computed only once.
        If `checksum` is false, only row counts are compared, which reads just the Parquet footers.
        """
        metrics = checksum_aggregates(df) if checksum else [F.count("*").alias("rows")]
        observation = Observation()
        path = self._zone.path(name)
        staged_df = self.write(df.observe(observation, *metrics), name, partition_by)
        actual = staged_df.agg(*metrics).first().asDict()
        if actual != observation.get:
            raise VerificationError(
                f"{path}: wrote {observation.get}, read back {actual}"
            )
        log.info("Wrote and verified %d rows for %s", actual["rows"], path)

    def published(self, name: str) -> DataFrame:
        """Read a published table from its final path. Call this after the `with` block exits."""
        return self._scan(name, self._zone.path(name))

    def _scan(self, name: str, path: str) -> DataFrame:
        schema = self._schemas[name]
        return (
            self._spark.read.schema(schema)
            .parquet(path)
            .select(*map(identifier, schema.names))
        )

    def _switch(self, name: str) -> None:
        target = FilePath(self._spark, self._zone.path(name))
        root = self._zone.root
        backup = FilePath(self._spark, _backup_path(self._zone.path(name)))
        if target.exists():
            if backup.exists():
                archive_path = f"{root}/.superseded/{name}-{uuid.uuid4().hex}"
                backup.move_to(FilePath(self._spark, archive_path))
            target.move_to(backup)
        FilePath(self._spark, f"{self._drafts}/{name}").move_to(target)


@dataclass(frozen=True)
class Lake:
    """The zones that jobs write to.

    `raw` holds copies of source data, `processed` joined or transformed data, `analytics`
    aggregates, `reports` human-readable exports, `quarantine` rejected input, and `streams` the
    checkpoints and outputs of streaming jobs.
    """

    raw: Zone
    processed: Zone
    analytics: Zone
    reports: Zone
    quarantine: Zone
    streams: Zone

    @classmethod
    def under(cls, root: str, **overrides: str) -> Self:
        """Create a lake with each zone at `<root>/<zone>`, unless `overrides` sets its path."""
        default_paths = {
            zone.name: f"{root.rstrip('/')}/{zone.name}" for zone in fields(cls)
        }
        return cls(
            **{zone: Zone(path) for zone, path in (default_paths | overrides).items()}
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls.under(new_scratch_path(spark, "lake"))


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the table's path, or its backup path if a replacement was interrupted."""
    if (
        FilePath(spark, path).exists()
        or not FilePath(spark, _backup_path(path)).exists()
    ):
        return path
    return _backup_path(path)


def checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count (`rows`) and order-independent `checksum`."""
    row_hash = F.xxhash64(*map(identifier, df.columns)).cast("decimal(28,0)")
    return [F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")]


def _backup_path(path: str) -> str:
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/.previous/{name}"


def _reads_from(df: DataFrame, directory: FilePath) -> bool:
    dir_uri = urlsplit(directory.uri)
    return any(
        file_uri.netloc == dir_uri.netloc
        and file_uri.path.startswith(f"{dir_uri.path}/")
        for file_uri in map(urlsplit, df.inputFiles())
    )
