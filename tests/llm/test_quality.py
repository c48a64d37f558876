"""Tests for the co-trained quality classifier on held-out data and with few or no labels."""

import random

import pytest

from salesloom.llm import quality, queries
from salesloom.llm.quality import CoTrainingSettings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where every fourth text is synthetic junk: a menu, all caps or one repeated word."""
    rng = random.Random(1)
    junk_generators = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: f"{words[0]} " * 80,
    ]
    texts = [generate_text(rng, rng.randint(40, 160)) for _ in range(600)]
    rows = [
        (n, t if n % 4 else junk_generators[n % 3](t.split()))
        for n, t in enumerate(texts, 100)
    ]
    return documents(spark, rows + EDGE_CASE_ROWS)


def test_accuracy_and_calibration_on_held_out_sample(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    scored_df = queries.quality_scores(spark, large_sample_dir).filter("held_out")
    results = scored_df.join(labels_df, "doc_id").toPandas()
    assert results.kept[results.quality == 1].mean() >= 0.99
    assert results.kept[results.quality == 0].mean() <= 0.05
    for score_col in ("score", "content_score", "page_score"):
        assert results[score_col].mean() == pytest.approx(
            results.quality.mean(), abs=0.02
        )


def test_co_training_learns_from_few_labels(spark, corpus):
    label_rows = [(n, int(n % 4 > 0)) for n in range(100, 160)] + [
        (101, 1),
        (200, None),
        (None, 0),
    ]
    settings = CoTrainingSettings(max_labelled=50)
    model = quality.fit_quality_model(
        corpus, make_labels_df(spark, label_rows), settings
    )
    assert all(50 < count <= 3 * 51 for count in model.received.values())

    filtered_df = quality.drop_low_quality(corpus, model)
    assert filtered_df.dtypes == corpus.dtypes
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    ids = {row.doc_id for row in filtered_df.collect()}
    assert ids & set(range(100, 700)) == {n for n in range(100, 700) if n % 4}

    text_only_scores = quality.score_quality(
        documents(spark, EDGE_CASE_ROWS)["doc_id", "text"], model
    ).collect()
    assert len(text_only_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for r in text_only_scores for value in r[1:]
    )


@pytest.mark.parametrize("given", [[], [(101, 1)], [(100, 0)]])
def test_drops_nothing_when_a_label_class_is_missing(spark, corpus, caplog, given):
    model = quality.fit_quality_model(corpus, make_labels_df(spark, given))
    assert quality.drop_low_quality(corpus, model).count() == corpus.count()
    assert "not of both qualities" in caplog.text


def test_minimal_labels_and_empty_input(spark, corpus):
    labels_df = make_labels_df(spark, [(100, 0), (101, 1)])
    empty_df = documents(spark, [])
    scored_df = quality.score_quality(
        corpus, quality.fit_quality_model(corpus, labels_df)
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == corpus.count()
    assert (
        quality.score_quality(
            empty_df, quality.fit_quality_model(empty_df, labels_df)
        ).collect()
        == []
    )
