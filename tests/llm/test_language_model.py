"""Test the sharded language model against a dict-based Kneser-Ney reference implementation."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from salesloom.llm import hash_arrays, language_model, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, fetch_sql_rows

START, END = "<start> ", "<end> "


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[size] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[size] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                next_counts.total(),
                sum(self.taken(context, count) for count in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = (
            [START] * (self.order - 1)
            + re.findall(r"[^\x20\x09-\x0D]+", lowercased)
            + [END]
        )
        return list(
            zip(*(tokens[offset:] for offset in range(self.order)), strict=False)
        )

    def taken(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        context = ngram[:-1]
        lower_order_prob = self.chance(ngram[1:])
        if context not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = (
            self.masses[context],
            self.followers[context][ngram[-1]],
        )
        return (
            count - self.taken(context, count) + discount_mass * lower_order_prob
        ) / total

    def figures(self, texts):
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        for ngrams in map(self.grams, texts):
            counts = [self.words[ngram[-1]] for ngram in ngrams]
            base_score = sum(
                math.log10((count + 0.5) / smoothed_total) for count in counts
            )
            score = sum(math.log10(self.chance(ngram)) for ngram in ngrams)
            yield len(ngrams), sum(map(bool, counts)), base_score, score


def assert_scores_match_reference(reference, scored, texts):
    rows = scored.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    assert len(rows) == len(texts)
    expected = list(
        reference.figures(map(dict(texts).get, (row.doc_id for row in rows)))
    )
    np.testing.assert_allclose([row[1:] for row in rows], expected, rtol=1e-9)


def test_sample_scores_match_reference(spark, sample_dir):
    texts = fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    held_out_ids = {
        doc_id for doc_id, _ in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts if doc_id not in held_out_ids], 3
    )
    scored = queries.perplexities(spark, sample_dir)
    assert_scores_match_reference(reference, scored, texts)
    assert {row.doc_id for row in scored.filter("held_out").collect()} == held_out_ids
    assert scored.first().train_tokens == reference.words.total()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharding_and_token_skew_do_not_affect_scores(spark, tmp_path, order):
    rng = random.Random(order)
    rows = [
        (n, generate_text(rng, rng.randint(0, 30)).replace(" ", " the ", 9))
        for n in range(10, 310)
    ]
    training = rows[:250] + EDGE_CASE_ROWS[:8]
    trained = language_model.train(
        documents(spark, training), str(tmp_path), order, 400
    )
    model = language_model.LanguageModel.load(spark, str(tmp_path))
    assert (
        model == trained and model.gram_shards > 10 and len(model.word_shard_sizes) > 1
    )

    scored = language_model.score(documents(spark, rows + EDGE_CASE_ROWS), model)
    assert_scores_match_reference(
        ReferenceLanguageModel([text for _, text in training], order),
        scored,
        rows + EDGE_CASE_ROWS,
    )


@pytest.mark.parametrize("training", [[], [(1, None)]])
def test_scores_with_empty_vocabulary(spark, tmp_path, training):
    model = language_model.train(documents(spark, training), str(tmp_path))
    scored = language_model.score(documents(spark, EDGE_CASE_ROWS), model)
    assert_scores_match_reference(
        ReferenceLanguageModel([text for _, text in training], 3),
        scored,
        EDGE_CASE_ROWS,
    )
    assert language_model.score(documents(spark, []), model).collect() == []


def test_reference_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(
        [generate_text(random.Random(n), 40) for n in range(50)], 3
    )
    for context in [(START, START), ("ba", "ke"), ("unseen", "ba"), ("ba", "unseen")]:
        probabilities = [
            reference.chance((*context, word)) for word in [*reference.words, "unseen"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_remote_shards_are_copied_before_memory_mapping(spark, tmp_path, monkeypatch):
    class FakeRemoteFileSystem:
        @staticmethod
        def from_uri(uri):
            return (
                fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
                uri.split("://")[1],
            )

    monkeypatch.setattr(hash_arrays, "FileSystem", FakeRemoteFileSystem)
    keys = hash_arrays.hash_rows([np.arange(2_000)])
    hash_arrays.write_shard(
        "store://model", 0, keys[:1_000], [np.arange(1_000) * 2**33]
    )
    rows, _ = hash_arrays.ShardReader("store://model", 1).look_up(
        np.zeros(2_000, int), keys
    )
    assert rows[:, 0].tolist() == [n * 2**33 for n in range(1_000)] + [0] * 1_000
