"""Distributed count aggregation into sorted hash files that workers memory-map.

Each file holds one shard: a palette (dictionary encoding) of its distinct count rows, and one entry
per key in ascending order. An entry is the key's hash with its low bits replaced by a palette
index. About 50 hash bits remain, so the false positive rate for absent keys is about one in a
billion. Each entry takes six bytes, because a directory stores the offset of every two-byte prefix.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import (
    argsort_by_group,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
    tally,
)
from salesloom.llm.workers import Batches, map_batches, iter_sorted_groups

BLOCK_SCHEMA = "shard long, rows long, labels array<binary>, values array<binary>"

_MAX_MERGE_ROWS = 1_000_000
_MAX_OPEN_SHARDS = 256
_SUFFIX_BYTES = 6
_SUFFIX_BITS = np.uint64(8 * _SUFFIX_BYTES)
_SUFFIX_MASK = np.uint64(256**_SUFFIX_BYTES - 1)
_NUM_PREFIXES = 256 ** (8 - _SUFFIX_BYTES)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of the given non-negative integer columns to a 64-bit key."""
    return splitmix64(combine_key_columns(columns))


def combine_key_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine `columns` into one with the same `hash_rows` result. A single column is unchanged."""
    combined = columns[0].astype(np.uint64, copy=False)
    for column in columns[1:]:
        combined = splitmix64(combined) ^ column.astype(np.uint64, copy=False)
    return combined


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash-partition keys that do not need to be co-located."""
    return keys % np.uint64(num_shards)


@dataclass(frozen=True)
class Counts:
    """A table of integer columns: `labels` are the grouping keys and `values` are their counts."""

    labels: list[np.ndarray]
    values: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.labels[0])

    def take(self, rows: np.ndarray | slice) -> "Counts":
        return Counts(
            [column[rows] for column in self.labels],
            [column[rows] for column in self.values],
        )

    def summed(self) -> "Counts":
        """Group by the labels and sum the values."""
        keys = hash_rows(self.labels)
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        return Counts(
            [column[order[starts]] for column in self.labels],
            [
                np.add.reduceat(column[order].astype(np.int64), starts)
                for column in self.values
            ],
        )

    def as_blocks(self, shard_ids: np.ndarray, sort_keys: np.ndarray) -> pa.RecordBatch:
        """Encode one `BLOCK_SCHEMA` row per shard, sorting by `sort_keys` for better compression."""
        unused_bits = 64 - int(sort_keys.max(initial=1)).bit_length()
        order = argsort_by_group(shard_ids, sort_keys << np.uint64(unused_bits))
        sorted_counts = self.take(order)
        bounds = [*find_run_starts(shard_ids[order]), len(order)]
        parts = [sorted_counts.take(slice(*span)) for span in pairwise(bounds)]
        compress = partial(_compress_column, zstandard.ZstdCompressor(level=1))
        list_type = pa.list_(pa.binary())
        return pa.record_batch(
            {
                "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
                "rows": np.diff(bounds),
                "labels": pa.array(
                    [list(map(compress, part.labels)) for part in parts], list_type
                ),
                "values": pa.array(
                    [list(map(compress, part.values)) for part in parts], list_type
                ),
            }
        )


def iter_partial_sums(parts: Iterable[Counts]) -> Iterator[Counts]:
    """Pre-aggregate a stream of counts in batches of bounded size."""
    buffer: list[Counts] = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= _MAX_MERGE_ROWS:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def reduce_shards(
    blocks: DataFrame,
    num_shards: int,
    finalize: Callable[[int, Counts | None], Batches],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by shard and call `finalize` with each shard's sums, or None if it is empty."""

    def reduce_partition(batches: Batches) -> Batches:
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            buffer: list[Counts] = []
            unmerged_rows = 0
            for block in (
                row
                for batch in shard_batches
                for row in batch.to_pylist()
                if row["rows"]
            ):
                buffer.append(_decode_block(block))
                unmerged_rows += block["rows"]
                if unmerged_rows >= 2 * _MAX_MERGE_ROWS:
                    buffer, unmerged_rows = [_merge_counts(buffer)], 0
            yield from finalize(shard, _merge_counts(buffer) if buffer else None)

    all_shards = blocks.sparkSession.range(num_shards).select(
        F.col("id").alias("shard")
    )
    padded_blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return map_batches(
        padded_blocks.repartition("shard").sortWithinPartitions("shard"),
        reduce_partition,
        schema,
    )


def write_shard(
    folder: str, shard: int, keys: np.ndarray, values: Sequence[np.ndarray]
) -> None:
    """Atomically write distinct keys and their count rows to a shard file."""
    row_hashes = hash_rows(values)
    distinct_hashes, _ = tally(row_hashes)
    codes = np.searchsorted(distinct_hashes, row_hashes)
    palette = np.zeros((len(distinct_hashes), len(values)), np.uint64)
    for column_index, column in enumerate(values):
        palette[codes, column_index] = column
    entries = np.sort(keys & ~_code_mask(len(palette)) | codes.astype(np.uint64))
    prefixes = (entries >> _SUFFIX_BITS).astype(np.int64)
    directory = lengths_to_offsets(
        np.bincount(prefixes, minlength=_NUM_PREFIXES)
    ).astype(np.uint32)
    # Pad with two entries so readers can load eight bytes at any position, including the end.
    suffixes = np.pad(entries, (0, 2)).view(np.uint8).reshape(-1, 8)[:, :_SUFFIX_BYTES]

    filesystem, parent = FileSystem.from_uri(folder)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        for section in (
            np.array(palette.shape, np.uint64),
            palette,
            directory,
            suffixes,
        ):
            stream.write(section.tobytes())
    filesystem.move(temp_path, f"{parent}/shard-{shard}")


class ShardReader:
    """Reads the shards in a folder. Workers on the same machine share the memory-mapped pages."""

    def __init__(self, folder: str, columns: int):
        self._columns = columns
        self._shard = lru_cache(_MAX_OPEN_SHARDS)(partial(_MappedShard, folder))

    def look_up(
        self, shard_ids: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count row (zeros if absent) and its position within its shard."""
        order = argsort_by_group(shard_ids, keys)
        shard_ids, keys = shard_ids[order], keys[order]
        rows = np.zeros((len(keys), self._columns), np.int64)
        positions = np.zeros(len(keys), np.int64)
        for start, end in pairwise([*find_run_starts(shard_ids), len(keys)]):
            found, shard_rows, shard_positions = self._shard(
                int(shard_ids[start])
            ).find(keys[start:end])
            output_indices = order[start + found]
            rows[output_indices], positions[output_indices] = (
                shard_rows,
                shard_positions,
            )
        return rows, positions


class _MappedShard:
    def __init__(self, folder: str, shard: int):
        content = np.memmap(_ensure_local_file(f"{folder}/shard-{shard}"), mode="r")
        shape = np.ndarray(2, np.int64, content)
        self._palette = np.ndarray(shape, np.int64, content, shape.nbytes)
        offset = shape.nbytes + self._palette.nbytes
        self._directory = np.ndarray(_NUM_PREFIXES + 1, np.uint32, content, offset)
        offset += self._directory.nbytes
        self._tails = np.ndarray(
            self._directory[-1] + 1, "<u8", content, offset, [_SUFFIX_BYTES]
        )
        self._code_mask = _code_mask(len(self._palette))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary-search each prefix bucket and return the found keys' indices, rows and positions."""
        prefixes = (keys >> _SUFFIX_BITS).view(np.int64)
        positions, ends = (
            self._directory[prefixes + offset].astype(np.int64) for offset in (0, 1)
        )
        target_suffixes = keys & (_SUFFIX_MASK ^ self._code_mask)
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = np.minimum(positions + (1 << bit), ends)
            positions += (probes - positions) * (
                self._tails[probes - 1] & _SUFFIX_MASK < target_suffixes
            )
        codes = self._tails[positions] & _SUFFIX_MASK ^ target_suffixes
        found = np.flatnonzero((positions < ends) & (codes <= self._code_mask))
        return (
            found,
            self._palette.take(codes[found].view(np.int64), axis=0),
            positions[found],
        )


def _code_mask(palette_rows: int) -> np.uint64:
    return np.uint64(2 ** palette_rows.bit_length() - 1)


def _ensure_local_file(uri: str) -> Path:
    """Return a local path for memory-mapping, copying a remote file to the executor's cache once."""
    filesystem, path = FileSystem.from_uri(uri)
    if isinstance(filesystem, LocalFileSystem):
        return Path(path)
    cache_path = Path(
        SparkFiles.getRootDirectory(), xxhash.xxh128_hexdigest(uri.encode())
    )
    if not cache_path.exists():
        temp_path = cache_path.with_name(uuid.uuid4().hex)
        copy_files(path, str(temp_path), source_filesystem=filesystem)
        temp_path.replace(cache_path)
    return cache_path


def _merge_counts(parts: Sequence[Counts]) -> Counts:
    labels = zip(*(part.labels for part in parts), strict=True)
    values = zip(*(part.values for part in parts), strict=True)
    return Counts(
        list(map(np.concatenate, labels)), list(map(np.concatenate, values))
    ).summed()


def _compress_column(compressor: zstandard.ZstdCompressor, column: np.ndarray) -> bytes:
    """Downcast and compress a column, grouping bytes by significance for better compression."""
    downcast = column.astype(np.min_scalar_type(int(column.max())))
    return compressor.compress(
        downcast.view(np.uint8).reshape(len(downcast), -1).T.tobytes()
    )


def _decode_block(block: dict) -> Counts:
    def decompress_column(content: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
            -1, block["rows"]
        )
        return np.frombuffer(byte_planes.T.tobytes(), f"u{len(byte_planes)}")

    return Counts(
        list(map(decompress_column, block["labels"])),
        list(map(decompress_column, block["values"])),
    )
