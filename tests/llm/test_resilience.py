"""Tests that operators tolerate task retries and invalid UTF-8 text."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from salesloom.llm import (
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    packing,
    simhash,
)
from salesloom.scratch import new_scratch_path
from tests.llm.corpus import documents, sort_rows, generate_text


def scored_by_own_model(docs):
    model_dir = new_scratch_path(docs.sparkSession, "model")
    return language_model.score(
        docs, language_model.train(docs, model_dir, shard_tokens=500)
    )


@pytest.mark.parametrize(
    "operator", [exact_dedup.exact_duplicates, packing.pack, scored_by_own_model]
)
def test_task_retry_after_producing_output_is_idempotent(spark, monkeypatch, operator):
    docs = documents(
        spark, [(n, generate_text(random.Random(n % 70), 20)) for n in range(100)]
    )
    expected = operator(docs).collect()
    map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                raise RuntimeError("lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    assert sort_rows(operator(docs).collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_duplicates,
        licenses.scan_licenses,
        line_dedup.deduplicate_lines,
        packing.pack,
        scored_by_own_model,
        simhash.fingerprints,
    ],
)
def test_handles_invalid_utf8_and_very_long_word(spark, operator):
    docs = documents(spark, [(1, "A sound beginning "), (2, "ab" * 100_000)])
    # Deliberately corrupt the text by appending invalid UTF-8 bytes.
    corrupted_df = docs.withColumn(
        "text", F.concat("text", F.lit(b"\xff\xc3 \x80").cast("string"))
    )
    assert {
        row.doc_id for row in operator(corrupted_df).select("doc_id").collect()
    } == {1, 2}
