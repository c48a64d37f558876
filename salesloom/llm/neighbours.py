"""Exact search for each document's nearest BM25 neighbour across a whole corpus.

Documents are indexed in blocks using corpus-wide statistics, and every block is scored against
every block. Memory is bounded by the block size; the work is quadratic in the number of blocks.
Documents are grouped into blocks by their most frequent term, which mostly separates languages,
and pairs of blocks with few terms in common are cheap to score.
Blocks are stored as files in the shared folder, so only their paths go through joins and shuffles.
"""

import io
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.arrays import lengths_to_offsets
from salesloom.llm.block_search import PostingBlock, CandidateBlock, SeedQueries
from salesloom.llm.bm25 import CorpusStats, lookup_doc_freqs, normalize_terms
from salesloom.llm.words import Words
from salesloom.llm.workers import CHUNK_BYTES, Batches, map_batches, iter_text_chunks
from salesloom.operators.lookups import broadcast_if_small, scanned_bytes
from salesloom.scratch import ScratchWorkspace, materialize
from salesloom.sources.files import FilePath

_DOCS_PER_BLOCK = 4_096
_BYTES_PER_POSTING = 4
# Per indexing task: the blocks buffered for grouping by kind, and the approximate input size.
_MAX_BUFFERED_BLOCKS = 4
_INDEX_TASK_BYTES = 96 * 2**20
# The cost of loading and weighting a candidate block is amortized over this many seed blocks.
_SEED_BLOCKS_PER_TASK = 10


class _BagOfWords(NamedTuple):
    """A document's distinct term hashes and their counts. `kind` is its most frequent term."""

    node: int
    length: int
    kind: int
    terms: np.ndarray
    counts: np.ndarray


class CorpusIndex:
    """A BM25 index over rows with a `text` and a 64-bit `node`, valid while its workspace is open.

    Only the statistics, `size` and `shared_terms`, remain usable after the workspace closes. Each
    block's posting lists take up to about `block_bytes`.
    """

    def __init__(self, texts: DataFrame, block_bytes: int, workspace: ScratchWorkspace):
        self._workspace = workspace
        self._folder = FilePath(texts.sparkSession, workspace.new_folder()).uri
        blocks = map_batches(
            _coalesce_small_splits(texts.select("node", "text")),
            partial(_build_index_blocks, block_bytes, self._folder),
            "documents long, words long, kind long, terms array<long>, holders array<int>,"
            " block string",
        )
        self._blocks = workspace.store(
            blocks.withColumn("shard", F.monotonically_increasing_id())
        )
        totals = self._blocks.agg(F.sum("documents"), F.sum("words")).first()
        self.size = CorpusStats(*(total or 0 for total in totals))
        self._holders = materialize(
            self._blocks.select(F.inline(F.arrays_zip("terms", "holders")))
            .groupBy(F.col("terms").alias("term"))
            .agg(F.sum("holders").alias("holders"))
            .filter(F.col("holders") > 1)
        )

    def shared_terms(self, terms: DataFrame) -> DataFrame:
        """Aggregate (`shard`, `term`) rows into a sorted `shared` array per shard.

        The array holds the terms that occur in more than one document of the corpus, each with its
        document frequency (`holders`).
        """
        shared = F.sort_array(F.collect_list(F.struct("term", "holders"))).alias(
            "shared"
        )
        return terms.join(self._holders, "term").groupBy("shard").agg(shared)

    def best_neighbours(self) -> DataFrame:
        """Return the top-scoring `neighbour` of each `node` that shares a term with another.

        Ties are broken by the smaller node id.
        """
        shared = self.shared_terms(
            self._blocks.select("shard", F.explode("terms").alias("term"))
        )
        block_files = map_batches(
            self._blocks.select("shard", "kind", "words", "block").join(
                shared, "shard"
            ),
            partial(_write_doc_freqs, self._folder),
            "kind long, words long, files array<string>",
        )
        blocks = self._workspace.store(block_files)
        num_blocks = blocks.count()
        cores = blocks.sparkSession.sparkContext.defaultParallelism
        num_tasks = cores * math.ceil(num_blocks / (cores * _SEED_BLOCKS_PER_TASK))
        num_tasks = max(1, min(num_blocks, num_tasks))
        # The unpartitioned window only sees one small row per block. Round-robin assignment gives
        # every task the same mix of blocks.
        row_number = F.row_number().over(Window.orderBy("kind", "words", "files"))
        seeds = (
            blocks.select("files", (row_number % num_tasks).alias("panel"))
            .repartitionById(num_tasks, "panel")
            .groupBy("panel")
            .agg(F.collect_list("files").alias("seeds"))
        )
        matches = map_batches(
            seeds.crossJoin(broadcast_if_small(blocks).select("files")),
            partial(_search_blocks, self.size),
            "node long, neighbour long, score double",
        )
        best = F.min(F.struct(-F.col("score"), "neighbour"))["neighbour"].alias(
            "neighbour"
        )
        return matches.groupBy("node").agg(best)


def _coalesce_small_splits(texts: DataFrame) -> DataFrame:
    """Coalesce small input splits, in which rarer kinds of documents would not fill a block."""
    if not (input_bytes := scanned_bytes(texts)):
        return texts
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(cores * math.ceil(input_bytes / (cores * _INDEX_TASK_BYTES)))


def _build_index_blocks(block_bytes: int, folder: str, batches: Batches) -> Batches:
    chunks = iter_text_chunks(batches, min(block_bytes, CHUNK_BYTES))
    for bags in _group_bags_by_kind(
        _iter_bags_of_words(chunks), max(1, block_bytes // _BYTES_PER_POSTING)
    ):
        block = _build_inverted_index(sorted(bags, key=attrgetter("node")))
        yield pa.record_batch(
            {
                "documents": [len(bags)],
                "words": [int(block.lengths.sum())],
                "kind": [bags[0].kind],
                "terms": pa.array([block.terms], pa.list_(pa.int64())),
                "holders": pa.array(
                    [block.sizes.astype(np.int32)], pa.list_(pa.int32())
                ),
                "block": [_write_arrays(folder, *block)],
            }
        )


def _iter_bags_of_words(chunks: Batches) -> Iterator[_BagOfWords]:
    for chunk in chunks:
        words = normalize_terms(Words.of(chunk["text"]))
        doc_indices, codes, counts = words.frequencies()
        terms = words.hashes().view(np.int64)[codes]
        offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(chunk))
        ).tolist()
        columns = (
            chunk["node"].to_pylist(),
            words.lengths.tolist(),
            offsets[:-1],
            offsets[1:],
        )
        for node, length, start, end in zip(*columns, strict=True):
            # Copy the slices so that a buffered bag does not keep its whole chunk in memory.
            arrays = terms[start:end].copy(), counts[start:end].astype(
                np.min_scalar_type(length)
            )
            yield _BagOfWords(
                node,
                length,
                int(arrays[0][arrays[1].argmax()]) if length else 0,
                *arrays,
            )


def _group_bags_by_kind(
    bags: Iterator[_BagOfWords], max_postings: int
) -> Iterator[list[_BagOfWords]]:
    """Group all bags into blocks of up to about `max_postings` postings, with few kinds each."""
    buffers: dict[int, list[_BagOfWords]] = {}
    buffer_sizes: Counter[int] = Counter()
    total_size, min_bag_size = 0, math.ceil(max_postings / _DOCS_PER_BLOCK)

    def pop_block() -> list[_BagOfWords]:
        nonlocal total_size
        block, initial_size = [], total_size
        for kind, _ in buffer_sizes.most_common():
            while buffer_sizes[kind] and initial_size - total_size < max_postings:
                block.append(buffers[kind].pop())
                buffer_sizes[kind] -= (
                    bag_size := max(min_bag_size, len(block[-1].terms))
                )
                total_size -= bag_size
            if not buffer_sizes[kind]:
                del buffer_sizes[kind], buffers[kind]
            if initial_size - total_size >= max_postings / 3:
                break
        return block

    for bag in bags:
        buffers.setdefault(bag.kind, []).append(bag)
        buffer_sizes[bag.kind] += (bag_size := max(min_bag_size, len(bag.terms)))
        total_size += bag_size
        while total_size >= _MAX_BUFFERED_BLOCKS * max_postings:
            yield pop_block()
    while total_size:
        yield pop_block()


def _build_inverted_index(bags: list[_BagOfWords]) -> PostingBlock:
    nodes, lengths, _, terms, counts = zip(*bags, strict=True)
    doc_indices = np.repeat(
        np.arange(len(bags), dtype=np.int16), [len(doc_terms) for doc_terms in terms]
    )
    encoded = pa.array(np.concatenate(terms)).dictionary_encode()
    counts = np.concatenate(counts)
    terms, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    ranks = ranks[encoded.indices.to_numpy()]
    doc_freqs = np.bincount(ranks, minlength=len(terms)).astype(np.int16)
    order = np.sort(ranks << 32 | np.arange(len(ranks))) & 0xFFFFFFFF
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return PostingBlock(
        np.array(nodes),
        np.array(lengths),
        terms,
        doc_freqs,
        doc_indices[order],
        counts[order],
    )


def _write_doc_freqs(folder: str, batches: Batches) -> Batches:
    """Write a second file per block with the corpus-wide document frequencies of its terms."""
    for batch in batches:
        rows = batch.select(["kind", "words", "block"]).to_pylist()
        for row, shared in zip(rows, batch["shared"], strict=True):
            block_uri = row.pop("block")
            doc_freqs = lookup_doc_freqs(
                PostingBlock(*_read_arrays(block_uri)).terms, shared.values
            )
            doc_freqs = doc_freqs.astype(np.min_scalar_type(doc_freqs.max(initial=0)))
            yield pa.RecordBatch.from_pylist(
                [{**row, "files": [block_uri, _write_arrays(folder, doc_freqs)]}]
            )


def _write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays to a uniquely named file, safe from task retries, and return its URI."""
    filesystem, parent = FileSystem.from_uri(folder)
    filesystem.create_dir(parent)
    name, buffer = uuid.uuid4().hex, io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    with filesystem.open_output_stream(
        f"{parent}/{name}", compression="zstd"
    ) as stream:
        stream.write(buffer.getbuffer())
    return f"{folder}/{name}"


def _read_arrays(uri: str) -> Iterator[np.ndarray]:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path, compression="zstd") as stream:
        data = stream.read()
    buffer = io.BytesIO(data)
    while buffer.tell() < len(data):
        yield np.load(buffer)


def _load_block(files: list[str]) -> tuple[PostingBlock, np.ndarray]:
    """Load a block and the corpus-wide document frequencies of its terms."""
    return PostingBlock(*_read_arrays(files[0])), next(_read_arrays(files[1]))


def _search_blocks(size: CorpusStats, batches: Batches) -> Batches:
    """Yield the best matches for each group of seed blocks among its candidate blocks."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for seed_files, pairs in groupby(rows, key=itemgetter("seeds")):
        seed_blocks = [SeedQueries(*_load_block(files)) for files in seed_files]
        for pair in pairs:
            block = CandidateBlock(*_load_block(pair["files"]), size)
            for seeds in seed_blocks:
                seeds.meet(block)
            del block
        yield from (seeds.matches() for seeds in seed_blocks)
