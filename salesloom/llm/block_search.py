"""Find the best BM25 match in a candidate block for each document of a query block.

Terms shared by many query-candidate pairs are scored by dense matrix multiplication, and the rest
through posting lists. All pairs are scored in single precision, and those within rounding error
of the best score are rescored in double precision.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salesloom.llm.arrays import concat_ranges, lengths_to_offsets, find_run_starts
from salesloom.llm.bm25 import CorpusStats

# Terms shared by more than this fraction of pairs are cheaper to score by matrix multiplication.
_DENSE_TERM_THRESHOLD = 1 / 500
_MAX_MATRIX_BYTES = 24 * 2**20
# Posting lists are padded to runs of this length, which are copied far faster than single postings.
_RUN_LENGTH = 8
_RUN_BATCH_SIZE = 2**13
_SEED_BATCH_SIZE = 512
_POSTING_BATCH_SIZE = 2**16
# A query with more near-ties than this (e.g. many duplicates) is rescored against the whole block.
_MAX_CONTENDERS = 8
_NO_NODE = np.iinfo(np.int64).max


class PostingBlock(NamedTuple):
    """Posting lists of length `sizes`, ordered by term hash. `docs` indexes the sorted `nodes`."""

    nodes: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray


class CandidateBlock:
    """BM25 weights for a block, given the corpus-wide document frequency (`holders`) of each term.

    Methods identify a term by its index in `terms`.
    """

    def __init__(self, block: PostingBlock, holders: np.ndarray, stats: CorpusStats):
        self.nodes = block.nodes
        self.terms = block.terms
        self.sizes = block.sizes.astype(np.int64)
        self._runs = -(-self.sizes // _RUN_LENGTH)
        self._first_runs = lengths_to_offsets(self._runs)
        self._docs = np.zeros((self._first_runs[-1], _RUN_LENGTH), np.int16)
        self._weights = np.zeros(self._docs.shape, np.float32)
        self._padding = self._first_runs * _RUN_LENGTH - lengths_to_offsets(self.sizes)
        posting_terms = np.repeat(np.arange(len(self.terms)), self.sizes)
        holders = holders.astype(int)
        for batch in _iter_slices(len(posting_terms), _POSTING_BATCH_SIZE):
            terms = posting_terms[batch]
            docs = block.docs[batch]
            padded_indices = np.arange(batch.start, batch.stop) + self._padding.take(
                terms
            )
            self._docs.reshape(-1)[padded_indices] = docs
            self._weights.reshape(-1)[padded_indices] = stats.weights(
                holders.take(terms), block.counts[batch], block.lengths.take(docs)
            )
        self._cells = posting_terms * len(self.nodes) + block.docs

    def matrix(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Build a dense weight matrix with one row per given term and one column per document."""
        matrix = np.zeros((len(terms), len(self.nodes)), dtype)
        self.add_lists(matrix, np.arange(len(terms)), terms)
        return matrix

    def add_lists(
        self, scores: np.ndarray, rows: np.ndarray, terms: np.ndarray
    ) -> None:
        """Add each term's posting weights to its row of `scores`. `rows` must be ascending."""
        run_counts = self._runs.take(terms)
        runs = concat_ranges(self._first_runs.take(terms), run_counts)
        row_starts = find_run_starts(rows)
        bounds = pairwise(
            [*lengths_to_offsets(run_counts)[row_starts].tolist(), len(runs)]
        )
        buffered = range(0)
        for row, (start, end) in zip(rows[row_starts].tolist(), bounds, strict=True):
            if end > buffered.stop:
                buffered = range(start, max(end, start + _RUN_BATCH_SIZE))
                batch = runs[start : buffered.stop]
                docs = self._docs.take(batch, axis=0).astype(np.intp).ravel()
                weights = (
                    self._weights.take(batch, axis=0)
                    .astype(scores.dtype, copy=False)
                    .ravel()
                )
            row_slice = slice(
                (start - buffered.start) * _RUN_LENGTH,
                (end - buffered.start) * _RUN_LENGTH,
            )
            np.add.at(scores[row], docs[row_slice], weights[row_slice])

    def weights(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the weight of each (term, document) pair, or 0 if the document lacks the term."""
        # Binary search is several times faster when the lookup keys are sorted.
        keys, inverse = np.unique(terms * len(self.nodes) + docs, return_inverse=True)
        indices = _find_sorted_indices(keys, self._cells)[inverse]
        return np.where(
            indices >= 0, self._weights.take(indices + self._padding.take(terms)), 0
        )


class SeedQueries:
    """Treats the documents of a block as queries and tracks the best match so far for each."""

    def __init__(self, block: PostingBlock, holders: np.ndarray):
        # Skip terms that occur in only one document, since they cannot match another.
        is_shared = holders > 0
        self._nodes = block.nodes
        self._terms = block.terms[is_shared]
        self._askers = block.sizes[is_shared]
        docs = block.docs[np.repeat(is_shared, block.sizes)]
        posting_terms = np.repeat(
            np.arange(len(self._terms), dtype=np.int32), self._askers
        )
        self._asked = posting_terms[np.argsort(docs, kind="stable")]
        self._sizes = np.bincount(docs, minlength=len(self._nodes))
        self._starts = lengths_to_offsets(self._sizes)
        # The relative rounding error of a sum of n positive numbers is less than n * eps.
        self._least_kept = 1 - 2 * self._sizes * float(np.finfo(np.float32).eps)
        self._best = np.zeros(len(self._nodes))
        self._neighbours = np.full(len(self._nodes), _NO_NODE)

    def meet(self, block: CandidateBlock) -> None:
        """Score the queries against `block` and update their best matches."""
        term_map = _find_sorted_indices(self._terms, block.terms)
        fallback_rows = []
        for rows, approx_scores in self._scores(
            np.arange(len(self._nodes)), block, term_map, np.float32
        ):
            max_scores = approx_scores.max(axis=1)
            thresholds = (
                np.maximum(max_scores, self._best[rows]) * self._least_kept[rows]
            )
            can_improve = (max_scores > 0) & (max_scores >= thresholds)
            rows = rows[can_improve]
            is_candidate = approx_scores[can_improve] >= thresholds[can_improve, None]
            within_limit = np.count_nonzero(is_candidate, axis=1) <= _MAX_CONTENDERS
            fallback_rows.append(rows[~within_limit])
            row_indices, docs = np.divmod(
                np.flatnonzero(is_candidate[within_limit]), len(block.nodes)
            )
            rows = rows[within_limit][row_indices]
            pair_indices, terms = self._queries(rows, term_map)
            scores = np.bincount(
                pair_indices, block.weights(terms, docs[pair_indices]), len(rows)
            )
            self._offer(rows, block.nodes[docs], scores)
        for rows, scores in self._scores(
            np.concatenate(fallback_rows), block, term_map, np.float64
        ):
            self._offer(rows, block.nodes[scores.argmax(axis=1)], scores.max(axis=1))

    def matches(self) -> pa.RecordBatch:
        columns = {
            "node": self._nodes,
            "neighbour": self._neighbours,
            "score": self._best,
        }
        return pa.record_batch(columns).filter(pa.array(self._best > 0))

    def _scores(
        self, rows: np.ndarray, block: CandidateBlock, term_map: np.ndarray, dtype: type
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query `rows` with their scores, one column per document of `block`.

        `term_map` gives each query term's index in the block, or -1. Self-matches score 0.
        """
        if not len(rows):
            return
        dense_terms = self._dense_terms(rows, block, term_map, dtype)
        weight_matrix = block.matrix(dense_terms, dtype)
        term_columns = np.full(len(block.terms), -1, np.int16)
        term_columns[dense_terms] = np.arange(len(dense_terms))
        for batch in _iter_slices(len(rows), _SEED_BATCH_SIZE):
            query_indices, terms = self._queries(rows[batch], term_map)
            columns = term_columns.take(terms)
            nodes = self._nodes[rows[batch]]
            dense_indices = np.flatnonzero(columns >= 0)
            sparse_indices = np.flatnonzero(columns < 0)
            query_matrix = np.zeros((len(nodes), len(dense_terms)), dtype)
            query_matrix.reshape(-1)[
                query_indices[dense_indices] * len(dense_terms) + columns[dense_indices]
            ] = 1
            scores = query_matrix @ weight_matrix
            block.add_lists(
                scores, query_indices[sparse_indices], terms[sparse_indices]
            )
            for row in np.flatnonzero(_find_sorted_indices(nodes, block.nodes) >= 0):
                scores[row, block.nodes == nodes[row]] = 0
            yield rows[batch], scores

    def _dense_terms(
        self, rows: np.ndarray, block: CandidateBlock, term_map: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Select the block's terms that benefit most from dense scoring, up to the matrix limit."""
        query_counts = self._askers
        if len(rows) < len(self._nodes):
            query_counts = np.bincount(self._asked_by(rows), minlength=len(self._terms))
        matched = np.flatnonzero(term_map >= 0)
        pair_counts = query_counts[matched] * block.sizes[term_map[matched]]
        dense_indices = np.flatnonzero(
            pair_counts > max(1, _DENSE_TERM_THRESHOLD * len(rows)) * len(block.nodes)
        )
        max_terms = (
            _MAX_MATRIX_BYTES
            // np.dtype(dtype).itemsize
            // max(len(block.nodes), len(rows))
        )
        max_terms = min(max_terms, np.iinfo(np.int16).max)
        return term_map[
            matched[dense_indices[np.argsort(-pair_counts[dense_indices])[:max_terms]]]
        ]

    def _queries(
        self, rows: np.ndarray, term_map: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in `rows` and the block term index of each query term in the block."""
        terms = term_map.take(self._asked_by(rows))
        matched = np.flatnonzero(terms >= 0)
        counts = np.diff(
            np.searchsorted(matched, lengths_to_offsets(self._sizes[rows]))
        )
        return np.repeat(np.arange(len(rows)), counts), terms[matched]

    def _asked_by(self, rows: np.ndarray) -> np.ndarray:
        if len(rows) and (np.diff(rows) == 1).all():
            return self._asked[self._starts[rows[0]] : self._starts[rows[-1] + 1]]
        return self._asked[concat_ranges(self._starts[rows], self._sizes[rows])]

    def _offer(self, rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray) -> None:
        """Update each query's best match from these candidates, breaking ties by smaller node."""
        order = np.lexsort((nodes, -scores))
        rows, first_indices = np.unique(rows[order], return_index=True)
        nodes = nodes[order[first_indices]]
        scores = scores[order[first_indices]]
        best_scores = self._best[rows]
        is_better = (scores > best_scores) | (scores == best_scores) & (
            nodes < self._neighbours[rows]
        )
        self._best[rows[is_better]], self._neighbours[rows[is_better]] = (
            scores[is_better],
            nodes[is_better],
        )


def _iter_slices(count: int, step: int) -> Iterator[slice]:
    return (slice(start, min(start + step, count)) for start in range(0, count, step))


def _find_sorted_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a non-empty sorted array, or -1 if it is missing."""
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)
