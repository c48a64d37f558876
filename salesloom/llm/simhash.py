"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.components import find_group_representatives, look_up
from salesloom.llm.decisions import kept_documents
from salesloom.llm.documents import select_id_and_text, text_key
from salesloom.llm.gray_index import find_near_duplicate_edges
from salesloom.llm.workers import (
    Batches,
    to_byte_strings,
    map_batches,
    iter_text_chunks,
)
from salesloom.scratch import ScratchWorkspace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BYTE_BIN_OFFSETS = np.arange(8) * 256
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id`, `text_key` and the 64-bit SimHash `fingerprint` (a long) for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hashes of more than half of the shingles, including duplicates. A text shorter than
    `shingle_words` forms a single shingle. Null texts and texts with no words get fingerprint 0.
    """
    return map_batches(
        select_id_and_text(docs, text_key()),
        partial(_fingerprint_batches, shingle_words),
        "doc_id long, text_key long, fingerprint long",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group rows into connected components of fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: the columns of `fingerprints`, `component_id` (the smallest id
    in the component, or null if all its ids are null) and `kept`, which is true for that document.
    Null and empty texts are linked like any others, and duplicate rows get identical results.
    The search is exact and processes each distinct fingerprint only once.
    """
    doc_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_key")
    with ScratchWorkspace(docs.sparkSession) as workspace:
        fingerprints_df = workspace.store(fingerprints(docs, shingle_words))
        nodes = workspace.store(
            fingerprints_df.groupBy(F.col("fingerprint").alias("node")).agg(
                F.min(doc_key).alias("first"), F.count("*").alias("copies")
            )
        )
        edges = find_near_duplicate_edges(nodes.select("node"), max_distance, workspace)
        representatives = find_group_representatives(
            nodes, edges, workspace
        ).withColumnRenamed("node", "fingerprint")
        canonical_key = F.coalesce("leader", doc_key)
        return materialize(
            look_up(fingerprints_df, representatives, "fingerprint", "left").select(
                *fingerprints_df.columns,
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == doc_key).alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates`, with all columns unchanged."""
    return kept_documents(docs, find_near_duplicates(docs, shingle_words, max_distance))


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        bits = [
            _simhash_bits(text, shingle_words)
            for text in to_byte_strings(chunk["text"])
        ]
        simhashes = np.packbits(bits, bitorder="little").view("<i8")
        yield chunk.select(["doc_id", "text_key"]).append_column(
            "fingerprint", pa.array(simhashes)
        )


def _simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    # Building a histogram of byte values first is an eighth of the work of counting each bit.
    bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BIN_OFFSETS
    byte_counts = np.bincount(bins.ravel(), minlength=8 * 256).reshape(8, 256)
    return (byte_counts @ _BYTE_TO_BITS).ravel() * 2 > len(hashes)
