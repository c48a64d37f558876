"""Pack documents into training windows together with their lexical neighbours.

Each document is linked to its nearest BM25 neighbour in the whole corpus, and connected documents
are sharded together. A window starts with a seed document and is filled with the shard's unused
documents that score highest for that seed, using corpus-wide statistics. The document that
overflows the window is split at the boundary and becomes the seed of the next window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.bm25 import Bm25Index, CorpusStats, normalize_terms
from salesloom.llm.components import connected_components
from salesloom.llm.documents import (
    select_id_and_valid_text,
    with_storage_position,
    text_key,
)
from salesloom.llm.neighbours import CorpusIndex
from salesloom.llm.tokenizing import ID_BYTES, TextEncoder, read_vocabulary
from salesloom.llm.words import Words
from salesloom.llm.workers import (
    Batches,
    map_batches,
    release_memory,
    iter_sorted_groups,
    iter_text_chunks,
)
from salesloom.operators.lookups import broadcast_if_small
from salesloom.operators.sequences import SequenceColumns, add_sequence_columns
from salesloom.scratch import ScratchWorkspace, materialize, short_lived_shuffles

_MAX_ADJACENT_DUPLICATES = 16
_SEQUENCES_PER_SHARD = 2**32
_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_TYPE = pa.struct(
    {**dict.fromkeys(_PIECE_INT_COLUMNS, pa.int64()), "token_ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingSettings:
    """Window size, end-of-document token id and shard size for sequence packing.

    A seed's query consists of all of its words. Its window is filled from a shard of neighbours
    with about `shard_bytes` of text, which also bounds task memory. With `keep_encoder`, a worker
    reuses its tokenizer and word cache across tasks, which holds about 80 MB for its lifetime.
    """

    window: int = 2048
    end_id: int = 1
    shard_bytes: int = 4 * 2**20
    keep_encoder: bool = True


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenize all documents, split them into pieces and pack the pieces into sequences.

    Returns one row per piece: `doc_id`, its `start` in the document and `length`, the document's
    `doc_tokens`, the `sequence_id` and the `offset` within it, and the `token_ids` as little-endian
    32-bit integers. Every token belongs to exactly one piece, and all sequences except the last of
    each shard are full. Sequence ids are not consecutive.

    With `keep_order`, the shards of a Parquet table are contiguous ranges of it instead, and
    sequence ids increase along them, so any interleaving of sources is preserved in the sequences.
    This skips the corpus-wide neighbour search; `renumber_by_seed_order` allows keeping the search
    while approximately following the table order.

    A null or empty text yields only the end-of-document token, and a long text spans several
    windows. Every row is packed, including duplicates and rows with a null id. Score ties are
    broken by the smaller id.
    """
    settings = settings or PackingSettings()
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_path)
    )
    ordered = with_storage_position(docs) if keep_order else None
    texts = select_id_and_valid_text(docs).withColumn(
        "node", F.xxhash64("doc_id", "text")
    )
    with short_lived_shuffles(docs.sparkSession):
        # The index is as large as the texts, so delete it before they are shuffled.
        with ScratchWorkspace(docs.sparkSession) as workspace:
            index = CorpusIndex(texts, settings.shard_bytes, workspace)
            if ordered is None:
                ordered = _order_by_neighbours(texts, index, workspace)
        shard_id = F.expr(f"position div {settings.shard_bytes}")
        sharded = ordered.select("doc_id", "text", shard_id.alias("shard"))
        terms = map_batches(
            sharded.repartition("shard").sortWithinPartitions("shard"),
            partial(_extract_shard_terms, settings),
            "shard long, term long",
        )
        shared = materialize(index.shared_terms(terms))
    # Pass each shard's shared terms as an extra row that sorts before its documents.
    rows = sharded.unionByName(shared, allowMissingColumns=True).repartition("shard")
    return map_batches(
        rows.sortWithinPartitions("shard", F.isnull("shared"), "doc_id", "text"),
        partial(_pack_shards, vocabulary, index.size, settings),
        ", ".join(f"{name} long" for name in _PIECE_INT_COLUMNS) + ", token_ids binary",
    )


def renumber_by_seed_order(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Renumber sequences from 0, ordered by the position of their first document in `docs`.

    Sources interleaved in `docs` are therefore interleaved in the sequences too. If `docs` is not a
    Parquet scan, it has no storage order and the pieces are returned unchanged.
    """
    if (ordered := with_storage_position(docs)) is None:
        return pieces
    pieces = materialize(pieces)
    positions = ordered.groupBy(F.col("doc_id").alias("seed")).agg(
        F.min("position").alias("place")
    )
    seeds = pieces.filter(F.col("offset") == 0).join(
        positions, F.expr("doc_id <=> seed")
    )
    sort_keys = ["place", "sequence_id"]
    numbered = add_sequence_columns(
        materialize(seeds.select(*sort_keys)), sort_keys, SequenceColumns("number")
    )
    return (
        pieces.join(
            broadcast_if_small(materialize(numbered.drop("place"))), "sequence_id"
        )
        .withColumn("sequence_id", F.col("number") - 1)
        .select(*pieces.columns)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows: `sequence_id`, `length`, `offsets` and `token_ids`.

    Token ids are padded to `window` unless the sequence length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(
        token_ids, window * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("length") == 1, token_ids)
        .otherwise(padded)
        .alias("token_ids"),
    )


def _order_by_neighbours(
    texts: DataFrame, index: CorpusIndex, workspace: ScratchWorkspace
) -> DataFrame:
    """Add each row's byte `position` in an ordering that keeps linked documents together.

    Within a connected component, a document that is not the nearest neighbour of any other is
    placed next to its own neighbour, so few edges are cut when a component is larger than a shard.
    Duplicates of a text match each other wherever they are placed, so heavily duplicated texts are
    scattered in small buckets instead of filling whole shards.
    """
    edges = workspace.store(index.best_neighbours())
    hubs = edges.select(
        F.col("neighbour").alias("node"), F.col("neighbour").alias("hub")
    )
    node_sizes = workspace.store(
        texts.groupBy("node").agg(
            F.sum(F.octet_length("text") + 1).alias("bytes"),
            F.min(text_key()).alias("text_key"),
        )
    )
    bucket_counts = node_sizes.groupBy("text_key").agg(
        F.floor(F.count("*") / _MAX_ADJACENT_DUPLICATES).alias("sets")
    )
    is_scattered = F.isnotnull("sets") & F.isnull("hub")
    total_bytes = node_sizes.agg(F.sum("bytes")).first()[0] or 1
    hashed_position = F.pmod(
        F.xxhash64("text_key", F.pmod("node", "sets")), F.lit(total_bytes)
    )
    nodes = workspace.store(
        node_sizes.join(bucket_counts.filter(F.col("sets") > 1), "text_key", "left")
        .join(connected_components(edges.toDF("a", "b"), workspace), "node", "left")
        .join(hubs.distinct(), "node", "left")
        .join(edges, "node", "left")
        .select(
            "node",
            "bytes",
            # Scattered rows leave gaps throughout the ordering, which their buckets then fill.
            F.when(is_scattered, F.col("node"))
            .otherwise(F.col("component"))
            .alias("component"),
            F.coalesce("hub", "neighbour").alias("hub"),
            F.when(is_scattered, hashed_position).alias("spot"),
        )
    )
    running_totals = SequenceColumns("number", {"end": "bytes"})
    ordered = add_sequence_columns(nodes, ["component", "hub", "node"], running_totals)
    position = F.coalesce("spot", F.col("end") - F.col("bytes")).alias("position")
    positions = materialize(ordered.select("node", position))
    return texts.join(broadcast_if_small(positions), "node")


def _extract_shard_terms(settings: PackingSettings, batches: Batches) -> Batches:
    for shard, parts in iter_sorted_groups(batches, "shard"):
        for batch in _iter_index_batches(parts, 2 * settings.shard_bytes):
            terms = normalize_terms(Words.of(batch["text"])).hashes().view(np.int64)
            yield pa.record_batch({"shard": np.full(len(terms), shard), "term": terms})


def _pack_shards(
    vocabulary: Broadcast,
    size: CorpusStats,
    settings: PackingSettings,
    batches: Batches,
) -> Batches:
    encoder = None
    get_encoder = _get_cached_encoder if settings.keep_encoder else TextEncoder
    for shard, parts in iter_sorted_groups(batches, "shard"):
        first_part = next(parts)
        corpus_stats = size, first_part["shared"].flatten()
        texts = (
            part.filter(part["shared"].is_null()) for part in chain([first_part], parts)
        )
        encoder = encoder or get_encoder(vocabulary.value)
        # Token offsets are global across shards, and each shard starts on a window boundary.
        token_offset = shard * _SEQUENCES_PER_SHARD * settings.window
        for batch in _iter_index_batches(texts, 2 * settings.shard_bytes):
            pieces = _pack_documents(
                batch, encoder, corpus_stats, token_offset, settings
            )
            token_offset += pc.sum(pieces["length"]).as_py()
            yield pieces


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: str) -> TextEncoder:
    return TextEncoder(vocabulary)


def _pack_documents(
    batch: pa.RecordBatch,
    encoder: TextEncoder,
    corpus_stats: tuple[CorpusStats, pa.StructArray],
    token_offset: int,
    settings: PackingSettings,
) -> pa.RecordBatch:
    """Index a batch of documents and pack them into windows, starting at `token_offset`."""
    words = Words.of(batch["text"])
    end_token = settings.end_id.to_bytes(ID_BYTES, "little")
    token_ids = [
        encoded + end_token for encoded in encoder.encode(batch["text"], words)
    ]
    doc_lengths = [len(encoded) // ID_BYTES for encoded in token_ids]
    terms = normalize_terms(words)
    release_memory()

    doc_ids, pieces = batch["doc_id"].to_pylist(), []
    for doc in _iter_retrieval_order(
        Bm25Index(terms, corpus_stats), doc_lengths, token_offset, settings
    ):
        for start, length in _split_at_window_boundaries(
            doc_lengths[doc], token_offset, settings.window
        ):
            location = divmod(token_offset + start, settings.window)
            piece_tokens = token_ids[doc][
                start * ID_BYTES : (start + length) * ID_BYTES
            ]
            pieces.append(
                (doc_ids[doc], start, length, doc_lengths[doc], *location, piece_tokens)
            )
        token_offset += doc_lengths[doc]
    return pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))


def _iter_index_batches(parts: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard as one batch, or as several if it is much larger than planned."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_text_chunks(parts):
        if sum(part["text"].nbytes for part in buffer) >= max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(chunk)
    yield pa.concat_batches(buffer)


def _iter_retrieval_order(
    index: Bm25Index,
    doc_lengths: list[int],
    token_offset: int,
    settings: PackingSettings,
) -> Iterator[int]:
    """Yield the index of every document in packing order, starting at `token_offset`."""
    used = np.zeros(len(doc_lengths), dtype=bool)
    doc, scores = 0, None
    for _ in doc_lengths:
        yield doc
        used[doc] = True
        overflows_window = (
            token_offset % settings.window + doc_lengths[doc] > settings.window
        )
        if scores is None or token_offset % settings.window == 0 or overflows_window:
            scores = np.where(used, -1.0, index.scores(doc))
        token_offset += doc_lengths[doc]
        scores[doc] = -1.0
        doc = int(scores.argmax())


def _split_at_window_boundaries(
    size: int, token_offset: int, window: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each piece of a document placed at `token_offset`."""
    start = 0
    while start < size:
        length = min(size - start, window - (token_offset + start) % window)
        yield start, length
        start += length
