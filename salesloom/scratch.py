"""Working space in the folder that the cluster shares through `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from salesloom.sources.files import FilePath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_shared_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary table in shared storage and return a scan of that table.

    Unlike a cache, the table survives executor loss and gives Spark accurate size statistics
    for broadcast decisions. It is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "intermediate")
    materialized_df = _write_and_reload(df, path)
    FilePath(df.sparkSession, path).remove_on_exit()
    return materialized_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as that action completes.

    Otherwise they accumulate until the driver's next garbage collection. Use this for a sequence
    of steps that each materialize their result.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchWorkspace:
    """A temporary shared directory for large intermediate tables, deleted on `with` block exit.

    Any DataFrame that reads those tables must be written or materialized inside the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "workspace")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        FilePath(self._spark, self._folder).remove()

    def new_folder(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `df` for the lifetime of the workspace (see `materialize`)."""
        return _write_and_reload(df, self.new_folder(), partition_by)


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="salesloom-")
