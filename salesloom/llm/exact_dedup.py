"""Exact deduplication using Patricia tries to compare full byte strings.

Each task first deduplicates its input locally, keeping one delegate (representative row) per
distinct text, so a text with millions of copies is shuffled once per task. Delegates are
partitioned by length and content hash. The hash is only used for routing: each reducer inserts the
full bytes into a trie, whose terminal nodes hold the best-ranked row.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.decisions import kept_documents
from salesloom.llm.documents import select_id_and_text, text_key
from salesloom.llm.radix_trie import RadixTrie
from salesloom.llm.workers import (
    Batches,
    to_byte_strings,
    map_batches,
    iter_text_chunks,
)
from salesloom.scratch import ScratchWorkspace, materialize
from salesloom.sources.files import FilePath

MAX_TRIE_BYTES = 96 * 2**20

_LOCAL_DEDUP_BYTES = 16 * 2**20
_RESULT_BATCH_ROWS = 10_000
_LOCAL_DEDUP_SCHEMA = (
    "doc_id long, text_key long, row long, chars long,"
    " digest binary, delegate long, copies long, content binary"
)
_RESULT_TYPE = pa.struct(
    dict.fromkeys(("delegate", "keep_row", "keep_id", "group_size"), pa.int64())
)

Normalizer = Callable[[bytes], bytes]
# (negated code point count, id is null, id, row number). The smallest key ranks best.
_RankKey = tuple[int, bool, int | None, int]


def without_whitespace(text: bytes) -> bytes:
    """Remove all ASCII whitespace."""
    return text.translate(None, b" \t\n\v\f\r")


def exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_whitespace,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Group rows whose texts are byte-identical after `normalize`.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    normalized text) and `text_key`. Exactly one row per group is kept: the one with the most code
    points in its original text, with ties broken by smallest id (nulls last).

    Null texts are treated as empty, and empty texts form a regular group. Every occurrence of a
    repeated row is counted. Each reducer holds about `trie_bytes`, plus one text of any length.
    """
    rows = select_id_and_text(docs).select(
        "*",
        text_key(),
        F.monotonically_increasing_id().alias("row"),
        F.length("text").cast("long").alias("chars"),
    )
    with ScratchWorkspace(docs.sparkSession) as workspace:
        # Row numbers and delegates depend on how the input is read; materialize to keep them stable.
        local_groups = workspace.store(
            map_batches(
                rows, partial(_deduplicate_locally, normalize), _LOCAL_DEDUP_SCHEMA
            )
        )
        delegates = local_groups.filter(F.isnotnull("content")).drop(
            "text_key", "delegate"
        )
        resolved_groups = map_batches(
            delegates.repartition(F.length("content"), "digest"),
            partial(
                _resolve_duplicate_groups,
                trie_bytes,
                FilePath(docs.sparkSession, workspace.new_folder()).uri,
            ),
            ", ".join(f"{field.name} long" for field in _RESULT_TYPE),
        )
        return materialize(
            local_groups.join(resolved_groups, "delegate").select(
                "doc_id",
                "keep_id",
                "group_size",
                (F.col("row") == F.col("keep_row")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"),
                "text_key",
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all columns unchanged."""
    return kept_documents(docs, exact_duplicates(docs, normalize))


@dataclass(slots=True)
class _Group:
    best: _RankKey
    size: int
    delegates: list[int]

    def absorb(self, other: "_Group") -> "_Group":
        self.best = min(self.best, other.best)
        self.size += other.size
        self.delegates += other.delegates
        return self


def _build_rank_keys(batch: pa.RecordBatch) -> list[_RankKey]:
    columns = (batch[name].to_pylist() for name in ("chars", "doc_id", "row"))
    return [
        (-chars, id_ is None, id_, row)
        for chars, id_, row in zip(*columns, strict=True)
    ]


def _deduplicate_locally(normalize: Normalizer, batches: Batches) -> Batches:
    """Assign each row a delegate: the best-ranked row with the same text in its chunk.

    Only delegates retain their content.
    """
    for chunk in iter_text_chunks(batches, _LOCAL_DEDUP_BYTES):
        indices_by_content: dict[bytes, list[int]] = {}
        for index, text in enumerate(to_byte_strings(chunk["text"])):
            indices_by_content.setdefault(normalize(text), []).append(index)

        ranks = _build_rank_keys(chunk)
        digests, delegates, copies, contents = ([None] * len(chunk) for _ in range(4))
        for content, indices in indices_by_content.items():
            best_index = min(indices, key=ranks.__getitem__)
            contents[best_index], copies[best_index] = content, len(indices)
            digest = hashlib.sha256(content).digest()
            for index in indices:
                digests[index], delegates[index] = digest, ranks[best_index][-1]
        yield pa.record_batch(
            {
                **{
                    name: chunk[name] for name in ("doc_id", "text_key", "row", "chars")
                },
                "digest": pa.array(digests, pa.binary()),
                "delegate": pa.array(delegates, pa.int64()),
                "copies": pa.array(copies, pa.int64()),
                "content": pa.array(contents, pa.binary()),
            }
        )


def _resolve_duplicate_groups(
    trie_bytes: int, spill_folder: str, batches: Batches
) -> Batches:
    """Map each delegate in a partition to the kept row and size of its duplicate group."""
    trie = RadixTrie(_Group.absorb, trie_bytes, spill_folder)
    for batch in batches:
        columns = (batch[name] for name in ("digest", "content", "copies"))
        for rank, digest, content, copies in zip(
            _build_rank_keys(batch), *columns, strict=True
        ):
            # A hash prefix keeps subtrees balanced even when many texts share a common prefix.
            key = digest.as_py()[:4] + content.as_py()
            trie.insert(key, _Group(rank, copies.as_py(), [rank[-1]]))

    results = (
        (delegate, group.best[-1], group.best[-2], group.size)
        for group in trie.drain()
        for delegate in group.delegates
    )
    while batch_rows := list(islice(results, _RESULT_BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _RESULT_TYPE))
