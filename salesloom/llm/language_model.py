"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Training builds three count tables with Spark, stored as sorted hash arrays without pruning:

- `words`: the frequency of each word. A word's position in this table is its id.
- `grams`: raw counts for highest-order n-grams, and continuation counts (distinct preceding words)
  for lower orders. N-grams are sharded by their second-to-last word, so each shard can derive its
  lower orders locally. The n-grams of a frequent word are salted by their last word to avoid skew.
- `contexts`: each context's total count, and how many words follow it once, twice and three or more
  times. Most contexts have a total of 1; these are omitted, as being a known n-gram implies their
  counts.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.arrays import lengths_to_offsets
from salesloom.llm.documents import select_id_and_text
from salesloom.llm.hash_arrays import (
    BLOCK_SCHEMA,
    Counts,
    ShardReader,
    combine_key_columns,
    hash_rows,
    assign_shards,
    iter_partial_sums,
    reduce_shards,
    write_shard,
)
from salesloom.llm.words import Words
from salesloom.llm.workers import Batches, map_batches, iter_text_chunks
from salesloom.sources.files import FilePath

ORDER = 3
SHARD_TOKENS = 750_000
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_CHUNK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_DISTINCT_WORD = 32
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
# Total count, distinct followers seen 1, 2 and 3+ times, and continuation count (unigrams only).
_CONTEXT_COLUMNS = 5
_EMPTY_KEYS = np.empty(0, np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the location and shard layout of its tables."""

    folder: str
    order: int
    shard_tokens: int
    train_tokens: int
    word_shard_sizes: list[int]
    # The number of distinct bigrams, then the number of words with continuation counts 1 to 4.
    unigram_statistics: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that `train` most recently saved to `folder`."""
        return cls(**json.loads(FilePath(spark, f"{folder}/model.json").read_text()))

    @property
    def distinct_tokens(self) -> int:
        return sum(self.word_shard_sizes)

    @property
    def gram_shards(self) -> int:
        return max(1, math.ceil(self.train_tokens / self.shard_tokens))

    @property
    def context_shards(self) -> int:
        return math.ceil(self.gram_shards / 2)


def train(
    docs: DataFrame, folder: str, order: int = ORDER, shard_tokens: int = SHARD_TOKENS
) -> LanguageModel:
    """Train a model on all texts and save it to `folder`, which must be shared by all executors.

    A null or empty text counts as one end token, duplicate rows are counted each time, and empty
    input gives an empty vocabulary. Each task holds the n-grams of about `shard_tokens` tokens at a
    time.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2.")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    tables = FilePath(spark, f"{folder}/tables-{uuid.uuid4().hex}").uri

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / (_TEXT_BYTES_PER_DISTINCT_WORD * shard_tokens))
    word_shards = reduce_shards(
        map_batches(texts, partial(_count_words, num_shards), BLOCK_SCHEMA),
        num_shards,
        partial(_write_vocabulary_shard, tables),
        "shard long, words long, tokens long",
    )
    _, shard_sizes, token_counts = zip(*sorted(word_shards.collect()), strict=True)
    model = LanguageModel(
        tables, order, shard_tokens, sum(token_counts), list(shard_sizes)
    )

    ngram_blocks = map_batches(texts, partial(_count_ngrams, model), BLOCK_SCHEMA)
    context_blocks = reduce_shards(
        ngram_blocks,
        model.gram_shards,
        partial(_write_ngram_shard, model),
        BLOCK_SCHEMA,
    )
    statistics = reduce_shards(
        context_blocks,
        model.context_shards,
        partial(_write_context_shard, model),
        "figure long, value long",
    )
    totals = sorted(statistics.groupBy("figure").sum("value").collect())
    model = replace(model, unigram_statistics=[value for _, value in totals])
    FilePath(spark, f"{folder}/model.json").write_text(json.dumps(asdict(model)))
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of every row in a single pass, without a shuffle.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the text's log10
    probability), its `perplexity`, and `base_score` (the log10 probability under a unigram model
    with add-0.5 smoothing). All out-of-vocabulary words map to a single unknown token. A null or
    empty text counts as one end token; duplicate rows and rows with a null id are scored normally.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = map_batches(
        select_id_and_text(docs), partial(_score_batches, model), schema
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = [0, *map(int, counts_of_counts)]
    if all(n[1:]):
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array([0.0, *FALLBACK_DISCOUNTS])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return (
        np.append(words.hashes(), _END_TOKEN_HASH),
        codes,
        lengths_to_offsets(words.lengths + 1),
    )


def _count_words(shards: int, batches: Batches) -> Batches:
    tokenized = (_tokenize(chunk["text"]) for chunk in iter_text_chunks(batches))
    chunk_counts = (
        Counts([hashes], [np.bincount(codes)]) for hashes, codes, _ in tokenized
    )
    return (
        _to_sharded_blocks(counts, shards) for counts in iter_partial_sums(chunk_counts)
    )


def _to_sharded_blocks(counts: Counts, shards: int) -> pa.RecordBatch:
    return counts.as_blocks(
        assign_shards(hash_rows(counts.labels), shards), *counts.labels
    )


def _write_vocabulary_shard(tables: str, shard: int, counts: Counts | None) -> Batches:
    counts = counts or Counts([_EMPTY_KEYS], [_EMPTY_KEYS])
    write_shard(f"{tables}/words", shard, hash_rows(counts.labels), counts.values)
    num_tokens = int(counts.values[0].sum())
    yield pa.record_batch(
        {"shard": [shard], "words": [len(counts)], "tokens": [num_tokens]}
    )


@dataclass(frozen=True)
class _TokenBatch:
    """Tokenized texts as indices into `ids`.

    `codes[-1]` holds the tokens, `codes[-2]` the token preceding each one, and so on.
    """

    offsets: np.ndarray
    ids: np.ndarray
    codes: list[np.ndarray]
    frequencies: np.ndarray
    shards: np.ndarray
    is_spread: np.ndarray

    def grams(
        self, order: int, rows: np.ndarray | slice = slice(None)
    ) -> list[np.ndarray]:
        """Return the word ids of the n-grams ending at `rows`, with one column per word."""
        return [self.ids[column[rows]] for column in self.codes[-order:]]


class _Vocabulary:
    """Encodes texts as n-grams of word ids and assigns each n-gram to a shard."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._words = ShardReader(f"{model.folder}/words", columns=1)
        self._first_ids = lengths_to_offsets(model.word_shard_sizes)
        self._unknown_id, self._start_id = self._first_ids[-1], self._first_ids[-1] + 1

    def tokens(self, texts: pa.Array) -> _TokenBatch:
        hashes, codes, offsets = _tokenize(texts)
        keys = hash_rows([hashes])
        word_shard_ids = assign_shards(keys, len(self._first_ids) - 1)
        rows, positions = self._words.look_up(word_shard_ids, keys)
        ids = np.where(
            rows[:, 0] > 0,
            self._first_ids[word_shard_ids] + positions,
            self._unknown_id,
        )
        # Code -1 is the start token, which precedes each text and has the end token's frequency.
        ids = np.append(ids, self._start_id).astype(np.min_scalar_type(self._start_id))
        frequencies = np.append(rows[:, 0], rows[-1, 0])

        columns = [codes]
        while len(columns) < self._model.order:
            columns.insert(0, _lag_within_text(columns[0], offsets, -1))
        id_hashes = hash_rows([ids])
        num_salts = (1 + 2 * frequencies // self._model.shard_tokens).astype(np.uint64)[
            columns[-2]
        ]
        salted_keys = id_hashes[columns[-2]] + id_hashes[codes] % num_salts
        ngram_shard_ids = assign_shards(salted_keys, self._model.gram_shards)
        return _TokenBatch(
            offsets, ids, columns, frequencies[codes], ngram_shard_ids, num_salts > 1
        )


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_value` at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _count_ngrams(model: LanguageModel, batches: Batches) -> Batches:
    vocabulary = _Vocabulary(model)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        tokens = vocabulary.tokens(chunk["text"])
        ones = np.ones(len(tokens.shards), np.uint8)
        ngrams = tokens.grams(model.order)
        sharded_counts = Counts(
            [tokens.shards, tokens.is_spread, *ngrams], [ones]
        ).summed()
        shard_ids, *labels = sharded_counts.labels
        last_bigram = labels[-2] * np.uint64(model.distinct_tokens + 2) + labels[-1]
        yield Counts(labels, sharded_counts.values).as_blocks(shard_ids, last_bigram)


def _write_ngram_shard(
    model: LanguageModel, shard: int, level: Counts | None
) -> Batches:
    """Write a shard's n-grams of all orders, and yield their partial context counts."""
    keys = [_EMPTY_KEYS]
    counts = [np.empty(0, np.int64)]
    for order in range(model.order, 1, -1) if level else ():
        (is_salted, *words), [level_counts] = level.labels, level.values
        keys.append(hash_rows(words))
        counts.append(level_counts)
        for partial_counts in (
            _sum_by_context(level),
            _counts_of_counts(order, level_counts),
        ):
            yield _to_sharded_blocks(partial_counts, model.context_shards)
        level = Counts(
            [is_salted, *words[1:]], [np.ones(len(level), np.uint8)]
        ).summed()
    if level:
        zero_columns = [np.zeros(len(level), np.uint8)] * (_CONTEXT_COLUMNS - 1)
        continuation_counts = Counts(
            [combine_key_columns(level.labels[1:])], [*zero_columns, *level.values]
        )
        yield _to_sharded_blocks(continuation_counts, model.context_shards)
    write_shard(
        f"{model.folder}/grams", shard, np.concatenate(keys), [np.concatenate(counts)]
    )


def _sum_by_context(level: Counts) -> Counts:
    [counts] = level.values
    sums = Counts(
        level.labels[:-1], [counts, counts == 1, counts == 2, counts > 2]
    ).summed()
    # Keep all salted contexts: they span shards, so their totals are partial until the next shuffle.
    sums = sums.take((sums.labels[0] > 0) | (sums.values[0] > 1))
    return Counts(
        [combine_key_columns(sums.labels[1:])],
        [*sums.values, np.zeros(len(sums), np.uint8)],
    )


def _counts_of_counts(order: int, counts: np.ndarray) -> Counts:
    """Return a histogram of small n-gram counts as a context table row under a reserved key."""
    return Counts(
        [_statistics_key(order)], list(_histogram(counts, _CONTEXT_COLUMNS)[:, None])
    )


def _statistics_key(order: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"counts of %d-grams" % order)], np.uint64
    )


def _histogram(counts: np.ndarray, max_count: int) -> np.ndarray:
    return np.bincount(counts[counts <= max_count], minlength=max_count + 1)[1:]


def _write_context_shard(
    model: LanguageModel, shard: int, sums: Counts | None
) -> Batches:
    sums = sums or Counts([_EMPTY_KEYS], [np.empty(0, np.int64)] * _CONTEXT_COLUMNS)
    statistics_keys = np.concatenate(
        [_statistics_key(n) for n in range(2, model.order + 1)]
    )
    is_statistic = np.isin(sums.labels[0], statistics_keys)
    stored = sums.take(is_statistic | (sums.values[0] > 1) | (sums.values[-1] > 0))
    write_shard(
        f"{model.folder}/contexts", shard, hash_rows(stored.labels), stored.values
    )

    continuation_counts = sums.values[-1][~is_statistic]
    unigram_statistics = np.array(
        [continuation_counts.sum(), *_histogram(continuation_counts, 4)]
    )
    yield pa.record_batch(
        {"figure": np.arange(len(unigram_statistics)), "value": unigram_statistics}
    )


class _Smoother:
    """Interpolates from the uniform distribution up to the longest known context."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._distinct_tokens = model.distinct_tokens
        self._grams = ShardReader(f"{model.folder}/grams", columns=1)
        self._contexts = ShardReader(f"{model.folder}/contexts", _CONTEXT_COLUMNS)
        self._discounts = {1: discounts(model.unigram_statistics[1:])}
        for order in range(2, model.order + 1):
            [counts_of_counts] = self._context_rows([_statistics_key(order)])
            self._discounts[order] = discounts(counts_of_counts[:4])

    def probabilities(self, tokens: _TokenBatch) -> np.ndarray:
        probs = np.full(len(tokens.shards), 1 / (self._distinct_tokens + 1))
        if not self._distinct_tokens:
            return probs
        num_bigrams, n1, n2 = self._model.unigram_statistics[:3]
        empty_context = np.array(
            [[num_bigrams, n1, n2, self._distinct_tokens - n1 - n2]]
        )
        word_rows = self._context_rows([tokens.ids])
        counts = word_rows[:, -1].take(tokens.codes[-1])
        probs = self._interpolated(1, counts, empty_context, probs)

        for order in range(2, self._model.order + 1):
            # A context is known if it was a known n-gram at the previous token.
            known = np.flatnonzero(_lag_within_text(counts, tokens.offsets, 1))
            words = tokens.grams(order, known)
            if order == 2:
                contexts = word_rows.take(tokens.codes[-2][known], axis=0)
            else:
                contexts = self._context_rows(words[:-1])
            # A known context missing from the table has a total of 1: one follower, seen once.
            contexts[:, :2] |= contexts[:, :1] == 0
            counts = np.zeros_like(counts)
            counts[known] = self._grams.look_up(tokens.shards[known], hash_rows(words))[
                0
            ][:, 0]
            probs[known] = self._interpolated(
                order, counts[known], contexts, probs[known]
            )
        return probs

    def _interpolated(
        self,
        order: int,
        counts: np.ndarray,
        contexts: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> np.ndarray:
        order_discounts = self._discounts[order]
        backoff_mass = sum(order_discounts[k] * contexts[:, k] for k in (1, 2, 3))
        return (
            counts
            - order_discounts[np.minimum(counts, 3)]
            + backoff_mass * lower_order_probs
        ) / contexts[:, 0]

    def _context_rows(self, labels: Sequence[np.ndarray]) -> np.ndarray:
        keys = hash_rows(labels)
        return self._contexts.look_up(
            assign_shards(keys, self._model.context_shards), keys
        )[0]


def _score_batches(model: LanguageModel, batches: Batches) -> Batches:
    vocabulary = _Vocabulary(model)
    smoother = _Smoother(model)
    base_total = model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        tokens = vocabulary.tokens(chunk["text"])
        sum_per_text = partial(np.add.reduceat, indices=tokens.offsets[:-1])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": sum_per_text(np.minimum(tokens.frequencies, 1)),
                "base_score": sum_per_text(
                    np.log10((tokens.frequencies + 0.5) / base_total)
                ),
                "score": sum_per_text(np.log10(smoother.probabilities(tokens))),
            }
        )
