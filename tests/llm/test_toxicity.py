"""Tests for the string kernel, and for the toxicity classifier on held-out and obfuscated insults.

The insulting texts are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesloom.llm import queries, string_kernel, toxicity
from salesloom.llm.sentence_labels import find_cue_words
from salesloom.llm.sentences import MAX_SENTENCE_WORDS, Sentences
from salesloom.llm.string_kernel import Landmarks
from salesloom.llm.words import Words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["nitwit", "blockhead", "dunderpate", "numbskull"]


def reference_kernel(a, b):
    def extract_features(word):
        weights = Counter()
        for (i, x), (_, y), (k, z) in combinations(enumerate(f" {word} "), 3):
            if k - i - 2 <= string_kernel.MAX_SKIPPED:
                weights[x + y + z] += string_kernel.DECAY ** (k - i - 2)
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    features_a = extract_features(a)
    features_b = extract_features(b)
    return (
        sum(features_a[key] * features_b.get(key, 0) for key in features_a)
        ** string_kernel.DEGREE
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 30)} {rng.choice(INSULTS) * (n % 5 == 0)} {generate_text(rng, 30)}",
        )
        for n in range(600)
    ]
    # Near-duplicates of one toxic text must not cause its harmless words to be learned as toxic.
    shared_text = f"{generate_text(rng, 200)} lighthouse. nitwit."
    rows += [
        (n, f"{shared_text} {generate_text(rng, 1)}") for n in range(600, 1_000, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (5_000, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.fit_toxicity(documents(spark, rows), labels_df)


def scores(spark, model, texts):
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
    return {texts[row.doc_id]: row.score for row in scored_df.collect()}


def test_kernel_matches_reference():
    words = ["", "a", "nitwit", "nitxwit", "aaaaaaa", "größer", "banana", "bananas" * 3]
    expected = [[reference_kernel(a, b) for b in words[1:]] for a in words]
    np.testing.assert_allclose(Landmarks(words[1:]).kernel(words), expected)


def test_landmark_features_reproduce_kernel_matrix():
    landmarks = Landmarks([*INSULTS, "nitwits", "nitwit"])
    features = landmarks.kernel(landmarks.words) @ landmarks.whitening()
    np.testing.assert_allclose(
        features @ features.T, landmarks.kernel(landmarks.words), atol=1e-9
    )


def test_sentences_split_at_punctuation_text_end_and_max_length():
    sentences = Sentences.of(
        pa.array(["", "Ab, c-d. EF! a b", "c d e f 42", "gh " * 30])
    )
    assert sentences.offsets.tolist() == [0, 0, 3, 4, 6]
    assert sentences.words.lengths.tolist() == [
        2,
        1,
        2,
        5,
        MAX_SENTENCE_WORDS,
        30 - MAX_SENTENCE_WORDS,
    ]
    words = sentences.words.vocabulary.take(sentences.words.codes[:10]).to_pylist()
    assert words == ["ab", "cd", "ef", "a", "b", "cdef", "d", "e", "f", ""]


def test_cue_words_pool_counts_across_single_occurrence_variants():
    rng = random.Random(4)
    variants = [
        f"dunder{suffix}" for suffix in "a e i o u an en in on un as es".split()
    ]
    toxic_texts = [
        f"{generate_text(rng, 40)} {' '.join(variants[n::2])}" for n in range(2)
    ]
    words = Words.of(pa.array(toxic_texts + [generate_text(rng, 40) for _ in range(6)]))
    cues = find_cue_words(words, np.repeat([1, 0], [2, 6]))
    assert set(words.vocabulary.take(cues).to_pylist()) == set(variants)


def test_learns_all_insults_with_few_landmarks():
    rng = random.Random(5)
    labels = (np.arange(600) % 5 == 0).astype(int)
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS) * int(label)}"
        for label in labels
    ]
    model = toxicity.fit_on_texts(
        pa.array(texts), labels, toxicity.TrainingSettings(landmarks=4)
    )
    assert set(INSULTS) <= set(model.machine.landmarks.words)
    assert min(model.machine.margins(Words.of(pa.array(INSULTS)))) > 0


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated = [
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "blockkhead",
        "dunderxpate",
        "numb5kull",
    ]
    obfuscated.append("block head")
    clean_text = generate_text(random.Random(2), 20_000)
    obfuscated_scores = scores(
        spark,
        model,
        [f"{clean_text[:200]} {word} {clean_text[-99:]}" for word in obfuscated],
    )
    assert min(obfuscated_scores.values()) >= 0.5
    assert min(scores(spark, model, [f"{clean_text} blockhead"]).values()) >= 0.5
    assert (
        max(
            scores(
                spark, model, [clean_text, "a lighthouse", "night with a bucket"]
            ).values()
        )
        < 0.5
    )


def test_recall_and_false_positives_on_held_out_sample(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    confusion_matrix = Counter(
        map(tuple, scored_df.join(labels_df, "doc_id")["toxic", "predicted"].collect())
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_edge_case_rows_and_empty_input(spark, model):
    rows = toxicity.score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0), (4, 0), (6, 0)]])
def test_score_is_constant_without_informative_labels(spark, caplog, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    [score] = {row.score for row in toxicity.score_toxicity(docs, model).collect()}
    assert score < 0.5 and "No toxic wording" in caplog.text
