"""Tests for exact top-k search against SQL and brute-force references."""

import math
import random

import pytest

from salesloom.llm import queries, top_k
from tests.llm.corpus import sort_rows, fetch_sql_rows


def make_sparse_vectors_df(spark, vectors, weight_type="long"):
    rows = [
        (key, list(vector), list(vector.values()), 7, 7)
        for key, vector in vectors.items()
    ]
    schema = f"id long, terms array<long>, weights array<{weight_type}>, shard int, score int"
    return spark.createDataFrame(rows, schema)


def test_nearest_embeddings_match_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert dict(result_df.dtypes)["rank"] == "int"
    assert sort_rows(result_df.collect()) == fetch_sql_rows(
        queries.NEAREST_VECTORS_SQL, sample_dir
    )


@pytest.mark.parametrize(("kind", "unit"), [("long", 1), ("double", 0.25)])
def test_sparse_vectors_with_ties_match_brute_force_across_tiles(spark, kind, unit):
    rng = random.Random(3)
    terms = [0] * 30 + list(range(1, 40)) + [2**40]
    vectors = {
        key: {
            term: unit * rng.randint(-2, 2)
            for term in rng.choices(terms, k=rng.randint(0, 5))
        }
        for key in range(-20, 180)
    }
    query_vectors = dict(list(vectors.items())[::9])
    expected = []
    for key, query in query_vectors.items():
        scores = {
            candidate_id: sum(
                weight * vector.get(term, 0) for term, weight in query.items()
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != key
        }
        top_matches = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:7]
        expected += [
            (key, rank, *pair) for rank, pair in enumerate(top_matches, start=1)
        ]

    input_dfs = make_sparse_vectors_df(
        spark, query_vectors, kind
    ), make_sparse_vectors_df(spark, vectors, kind)
    assert (
        sorted(top_k.top_k(*input_dfs, 7, shard_rows=70, block_queries=10).collect())
        == expected
    )


def test_excludes_invalid_vectors_and_keeps_short_vectors(spark):
    rows = [
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [math.inf]),
        (8, [-math.inf]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = top_k.quantize_vectors(embeddings_df, "vec_id", "embedding", 4)
    result_df = top_k.top_k(
        vectors_df.filter("id IN (0, 5)"), vectors_df, 10, skip_own_id=False
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 0, 20),
        (0, 2, 1, 8),
        (0, 3, 2, 0),
        (0, 4, 3, -8),
    ]


def test_component_overflowing_int64_does_not_fail(spark):
    embeddings_df = spark.createDataFrame(
        [(0, [0.0, 1.0]), (1, [3e38, 1.0])], "id long, v array<float>"
    )
    vectors_df = top_k.quantize_vectors(embeddings_df, "id", "v", 2)
    assert sorted(top_k.top_k(vectors_df, vectors_df, 1).collect()) == [
        (0, 1, 1, 4),
        (1, 1, 0, 4),
    ]


def test_no_queries_or_no_candidates(spark):
    single_df = make_sparse_vectors_df(spark, {1: {1: 1}})
    empty_df = make_sparse_vectors_df(spark, {})
    for queries_df, candidates_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_k.top_k(queries_df, candidates_df, 3).collect() == []
