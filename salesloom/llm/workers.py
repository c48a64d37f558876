"""Helpers for running this package's Python code on executors, over bounded-size Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from salesloom.scratch import new_scratch_path
from salesloom.sources.files import FilePath

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use tens of times as much memory as the input text.
CHUNK_BYTES = 2 * 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = FilePath(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
        zip_path.write_bytes(buffer.getvalue())
        zip_path.remove_on_exit()
        spark.sparkContext.addPyFile(zip_path.uri)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping the library first so that executors can import it."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory from Arrow's pool, which is otherwise unavailable to other allocators."""
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most `max_bytes` of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from _split_on_key_change(batch, (np.cumsum(sizes) - sizes) // max_bytes)


def iter_sorted_groups(
    batches: Batches, key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream (key, batches) groups from a partition that is sorted by the integer column `key`."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_on_key_change(batch, batch[key].to_numpy())
    )
    return groupby(chunks, key=lambda chunk: chunk[key][0].as_py())


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert non-null texts to raw bytes, whether or not they are valid UTF-8."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _split_on_key_change(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if len(keys):
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        ):
            yield batch.slice(start, end - start)
