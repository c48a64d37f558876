"""Exact top-k inner-product search using term-at-a-time accumulation.

Candidates are hash-partitioned into shards and queries into blocks. Each task builds an inverted
index over one shard, accumulates scores for one block of queries and selects each query's best
candidates. The per-shard results are then merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesloom.llm.arrays import find_run_starts
from salesloom.llm.workers import ship_library
from salesloom.scratch import materialize

SHARD_ROWS = 8_192
QUERY_BLOCK_SIZE = 8_192

# Maximum number of scores accumulated at once; at 8 bytes each, they fit in the CPU cache.
_MAX_SCORE_CELLS = 2**17
# Posting lists covering at least this fraction of a shard are faster to add as a dense vector.
_DENSITY_THRESHOLD = 0.25


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to the `top_k` input schema, quantizing each x to floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return vectors.filter(is_finite).select(
        F.col(id_column).alias("id"),
        F.transform(vector, lambda _, index: index).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, `rank`, `id`, `score`.

    Both inputs are sparse vectors: an `id`, an array of distinct integer `terms` and an equally
    long array of `weights`. Missing terms have weight 0, so vectors of any length are comparable,
    and a candidate with no shared term scores 0 and is still ranked. Integer weights give exact
    scores as long as those fit in 64 bits; other weights give doubles.

    Ties are broken by the smaller id. With fewer than `k` candidates all are returned, and with
    none the result is empty. Rows with a null id, array or element are dropped, and rows sharing
    an id are deduplicated to the smallest. Every query is scored against every candidate, in tasks
    of bounded size.
    """
    has_integer_weights = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    score_type = "long" if has_integer_weights else "double"
    queries, candidates = (
        _deduplicate_by_id(df, score_type) for df in (queries, candidates)
    )
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    ship_library(queries.sparkSession)
    query_tiles = queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    shard_tiles = candidates.withColumns(
        {
            "block": _explode_partition_ids(num_blocks),
            "shard": _hash_partition_id(num_shards),
        }
    )
    best_per_shard = (
        query_tiles.groupBy("block", "shard")
        .cogroup(shard_tiles.groupBy("block", "shard"))
        .applyInArrow(search, f"query_id long, id long, score {score_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = best_per_shard.select("query_id", rank.alias("rank"), "id", "score")
    return ranked.filter(F.col("rank") <= k)


def _deduplicate_by_id(df: DataFrame, weight_type: str) -> DataFrame:
    terms = F.col("terms").cast("array<long>").alias("terms")
    weights = F.col("weights").cast(f"array<{weight_type}>").alias("weights")
    is_valid = (
        F.isnotnull("id")
        & (F.array_size("terms") == F.array_size("weights"))
        & F.forall("terms", F.isnotnull)
        & F.forall("weights", F.isnotnull)
    )
    return materialize(
        df.filter(is_valid)
        .groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.min(F.struct(terms, weights)).alias("row"))
        .select("id", "row.*")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


@dataclass(frozen=True)
class _Postings:
    """The posting list for one term: the rows that contain it and its weight in each."""

    rows: np.ndarray
    weights: np.ndarray

    def add_to(self, scores: np.ndarray, query_postings: "_Postings") -> None:
        """Scatter-add the postings, scaled by each query's weight, into that query's score row."""
        if len(self.rows) < _DENSITY_THRESHOLD * scores.shape[1]:
            scores[np.ix_(query_postings.rows, self.rows)] += np.outer(
                query_postings.weights, self.weights
            )
            return
        dense_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_weights[self.rows] = self.weights
        for row, weight in zip(
            query_postings.rows, query_postings.weights, strict=True
        ):
            scores[row] += weight * dense_weights


def _build_inverted_index(vectors: pa.Table) -> dict[int, _Postings]:
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    terms, weights = terms[order], pc.list_flatten(vectors["weights"]).to_numpy()[order]
    term_counts = pc.list_value_length(vectors["terms"]).to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), term_counts)[order]
    return {
        int(terms[start]): _Postings(row_indices[start:end], weights[start:end])
        for start, end in pairwise([*find_run_starts(terms), len(terms)])
    }


def _score_rows(queries: pa.Table, shard: pa.Table) -> Iterator[np.ndarray]:
    """Yield each query's inner products with every row of the shard, in query order."""
    index = _build_inverted_index(shard)
    score_type = shard["weights"].type.value_type.to_pandas_dtype()
    batch_size = max(1, _MAX_SCORE_CELLS // max(1, len(shard)))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        scores = np.zeros((len(batch), len(shard)), score_type)
        for term, query_postings in _build_inverted_index(batch).items():
            if term in index:
                index[term].add_to(scores, query_postings)
        yield from scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    candidate_ids = shard["id"].to_numpy()
    results: dict[str, list] = {"query_id": [], "id": [], "score": []}
    for query_id, scores in zip(
        queries["id"].to_pylist(), _score_rows(queries, shard), strict=True
    ):
        top_indices = _top_k_indices(scores, k + 1)
        if skip_own_id:
            top_indices = top_indices[candidate_ids[top_indices] != query_id]
        results["query_id"] += [query_id] * len(top_indices)
        results["id"] += candidate_ids[top_indices].tolist()
        results["score"] += scores[top_indices].tolist()
    column_types = {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "score": shard["weights"].type.value_type,
    }
    return pa.table(results, pa.schema(column_types))
