"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernels of their distinct words. The
Nystroem approximation makes the SVM linear, so a sentence's margin is a sum over its words and each
distinct word is scored only once. A document's score is calibrated from its sentence margins.
"""

import logging
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.arrays import find_run_starts
from salesloom.llm.documents import select_id_and_valid_text, text_key
from salesloom.llm.labels import deduplicate_labels
from salesloom.llm.linear import LinearModel, fit_logistic, fit_svm, sigmoid
from salesloom.llm.sentence_labels import find_cue_words, near_dedup_mask
from salesloom.llm.sentences import Sentences, merge_split_words
from salesloom.llm.string_kernel import Landmarks
from salesloom.llm.words import WordCache, Words
from salesloom.llm.workers import Batches, map_batches, iter_text_chunks
from salesloom.scratch import ScratchWorkspace

log = logging.getLogger(__name__)

_WORD_CACHE_SIZE = 500_000
_WORD_BATCH_SIZE = 256
_SENTENCE_BATCH_SIZE = 256
_SENTENCES_PER_CUE = 16
_VARIANTS_PER_CUE = 16
# Roughly the kernel similarity between a word and the same word with one character inserted.
_CONFUSABLE_THRESHOLD = 0.45
_CALIBRATION_PENALTY = 1.0


@dataclass(frozen=True)
class TrainingSettings:
    """Size limits for the in-memory training sample, and the SVM hyperparameters.

    The sample is capped at `max_texts` whole texts and `max_bytes`, with a third of each reserved
    for toxic texts. `landmarks` is exceeded when more are needed to cover every cue word and an
    equal number of clean words.
    """

    max_texts: int = 30_000
    max_bytes: int = 12 * 2**20
    max_clean_sentences: int = 6_000
    landmarks: int = 384
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SentenceSVM:
    """A linear SVM whose features are the kernel similarities to its landmarks.

    `halves` lists the token pairs to merge before scoring, because they form a toxic word split
    by whitespace.
    """

    landmarks: Landmarks
    linear: LinearModel
    halves: Sequence[tuple[str, str]] = ()
    _word_values: WordCache[float] = field(
        default_factory=lambda: WordCache(_WORD_CACHE_SIZE)
    )

    def margins(self, sentences: Words) -> np.ndarray:
        """Return the SVM margin of each sentence; a positive margin means toxic."""
        sentences = merge_split_words(sentences, self.halves)
        word_scores = np.array(
            self._word_values.results(sentences.vocabulary, self._measure)
        )
        sentence_ids, codes, _ = sentences.frequencies()
        return (
            np.bincount(sentence_ids, word_scores[codes], len(sentences.lengths))
            + self.linear.bias
        )

    def _measure(self, words: list[str]) -> list[float]:
        return (self.landmarks.kernel(words) @ self.linear.weights).tolist()

    def __reduce__(self) -> tuple[type, tuple]:
        """Exclude the word cache when pickling or copying."""
        return SentenceSVM, (self.landmarks, self.linear, self.halves)


@dataclass(frozen=True)
class ToxicityModel:
    machine: SentenceSVM
    calibration: LinearModel


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings | None = None
) -> ToxicityModel:
    """Train a model on the documents, or single sentences, labelled in `labels` (`doc_id`, `toxic`).

    Null labels and null ids are ignored, and identical texts are deduplicated. If no word separates
    the two classes, or there are no examples, a warning is logged and the model gives every text
    the same score.
    """
    settings = settings or TrainingSettings()
    return fit_on_texts(*_sample_training_data(docs, labels, settings), settings)


def fit_on_texts(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    """Train a model like `fit_toxicity`, on examples that are already in memory."""
    keep_mask = near_dedup_mask(Words.of(texts), labels)
    sentences = Sentences.of(texts.filter(keep_mask))
    labels = labels[keep_mask]
    cues = find_cue_words(sentences.by_text(), labels)
    if not len(cues):
        log.warning("No toxic wording stands out in %d labelled texts.", len(labels))
        svm = SentenceSVM(Landmarks([]), LinearModel(np.zeros(0), -1.0))
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        return ToxicityModel(svm, LinearModel(np.zeros(3), float(np.log(prior_odds))))
    rng = np.random.default_rng(settings.seed)
    svm, distinctive_cues = _fit_svm(sentences, labels, cues, settings, rng)

    # Obfuscated toxic words have smaller margins, so calibrate on obfuscated copies of the texts too.
    spellings = sentences.words.vocabulary.to_numpy(zero_copy_only=False)
    spellings[distinctive_cues] = [
        _insert_random_letter(cue, rng) for cue in spellings[distinctive_cues]
    ]
    variants = sentences.words, sentences.words.respelled(pa.array(spellings))
    features = np.vstack(
        [_calibration_features(sentences, svm.margins(words)) for words in variants]
    )
    return ToxicityModel(
        svm, fit_logistic(features, np.tile(labels, 2), _CALIBRATION_PENALTY)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the number of `toxic_sentences` for every row.

    The score depends only on the row's full text. A null or empty text scores like one with only
    clean sentences. Rows with a duplicate or null id are scored like any other.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, score double, toxic_sentences long"
    return map_batches(
        select_id_and_valid_text(docs), partial(_score_batches, broadcast_model), schema
    )


def _score_batches(shared: Broadcast, batches: Batches) -> Batches:
    model: ToxicityModel = shared.value
    for chunk in iter_text_chunks(batches):
        sentences = Sentences.of(chunk["text"])
        margins = model.machine.margins(sentences.words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "score": sigmoid(
                    model.calibration.margins(_calibration_features(sentences, margins))
                ),
                "toxic_sentences": np.bincount(
                    sentences.owners[margins > 0], minlength=len(chunk)
                ),
            }
        )


def _calibration_features(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Return each text's max margin and log-scaled positive margins, in total and per ten sentences."""
    sentence_counts = np.maximum(np.diff(sentences.offsets), 1)
    max_margins = np.full(len(sentence_counts), -1.0)
    np.maximum.at(max_margins, sentences.owners, margins)
    positive_sums = np.bincount(
        sentences.owners, np.maximum(margins, 0), len(sentence_counts)
    )
    return np.column_stack(
        [
            max_margins,
            np.log1p(positive_sums),
            np.log1p(10 * positive_sums / sentence_counts),
        ]
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> tuple[pa.Array, np.ndarray]:
    """Collect a stratified sample, taking texts in hash order up to each label's share of the limits."""
    texts = select_id_and_valid_text(docs).select("*", text_key())
    label_by_key: dict[int, int] = {}
    with ScratchWorkspace(docs.sparkSession) as workspace:
        sizes = texts.select(
            "doc_id", "text_key", F.octet_length("text").alias("bytes")
        )
        labelled = workspace.store(
            sizes.join(deduplicate_labels(labels, "toxic"), "doc_id")
            .groupBy("text_key", "bytes")
            .agg(F.max("label").alias("label"))
        )
        for label, fraction in ((0, 2 / 3), (1, 1 / 3)):
            candidates = labelled.filter(F.col("label") == label).orderBy("text_key")
            remaining_bytes = settings.max_bytes * fraction
            for key, size, _ in candidates.take(int(settings.max_texts * fraction)):
                if size <= remaining_bytes:
                    label_by_key[key], remaining_bytes = label, remaining_bytes - size

    keys = docs.sparkSession.createDataFrame(
        pa.table({"text_key": pa.array(label_by_key, pa.int64())})
    )
    sample_df = (
        texts.join(F.broadcast(keys), "text_key").select("text_key", "text").distinct()
    )
    sample = sample_df.toArrow().sort_by("text_key")
    sample_labels = np.array(
        [label_by_key[key] for key in sample["text_key"].to_pylist()], np.int64
    )
    return sample["text"].combine_chunks(), sample_labels


def _fit_svm(
    texts: Sentences,
    labels: np.ndarray,
    cues: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[SentenceSVM, np.ndarray]:
    """Fit the SVM on sentences containing a cue word, with similar clean sentences as hard negatives.

    Also returns the distinctive cues, which are not similar to any clean word. Only these are
    augmented with obfuscated variants, since a variant of any other cue could be a clean word.
    """
    sentences = texts.words
    from_toxic_text = labels[texts.owners] == 1
    vocabulary = sentences.vocabulary.to_numpy(zero_copy_only=False)
    sentence_ids, codes, _ = sentences.frequencies()
    is_toxic = from_toxic_text[sentence_ids]
    clean_words, first_indices = np.unique(codes[~is_toxic], return_index=True)
    is_cue = np.isin(clean_words, cues)
    similarity = np.ones(len(clean_words))
    similarity[~is_cue], max_clean_similarity = _max_similarities(
        vocabulary[clean_words[~is_cue]], vocabulary[cues]
    )
    by_similarity = np.argsort(-similarity, kind="stable")
    distinctive_cues = cues[max_clean_similarity < _CONFUSABLE_THRESHOLD]

    hard_negatives = sentence_ids[~is_toxic][
        first_indices[by_similarity[: settings.max_clean_sentences * 3 // 4]]
    ]
    random_negatives = rng.permutation(np.flatnonzero(~from_toxic_text))
    negatives = np.union1d(
        hard_negatives, random_negatives[: settings.max_clean_sentences // 4]
    )
    examples = [
        set(vocabulary[sentences.codes[slice(*sentences.offsets[i : i + 2])]])
        for i in (
            *negatives,
            *_select_sentences_per_cue(sentence_ids[is_toxic], codes[is_toxic], cues),
        )
    ]
    for cue in np.repeat(vocabulary[distinctive_cues], _VARIANTS_PER_CUE):
        examples.append({_insert_random_letter(cue, rng)})

    confusable_words = clean_words[by_similarity[~is_cue[by_similarity]]]
    num_landmarks = max(settings.landmarks, 2 * len(cues))
    landmarks = Landmarks(
        vocabulary[np.concatenate([cues, confusable_words])[:num_landmarks]]
    )
    whitening = landmarks.whitening()
    features = _sentence_kernels(landmarks, examples) @ whitening
    linear_svm = fit_svm(
        features, np.arange(len(examples)) >= len(negatives), settings.penalty
    )
    cue_splits = _distinctive_cue_splits(
        vocabulary[distinctive_cues], set(vocabulary[clean_words])
    )
    svm = SentenceSVM(
        landmarks,
        LinearModel(whitening @ linear_svm.weights, linear_svm.bias),
        cue_splits,
    )
    return svm, distinctive_cues


def _distinctive_cue_splits(
    cues: Sequence[str], clean_words: set[str]
) -> list[tuple[str, str]]:
    """Return every two-part split of each cue, except those where both parts are clean words."""
    splits = ((cue[:pos], cue[pos:]) for cue in cues for pos in range(1, len(cue)))
    return [parts for parts in splits if not clean_words.issuperset(parts)]


def _max_similarities(
    words: Sequence[str], cues: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's maximum kernel similarity to any cue, and each cue's to any word."""
    word_maxima = [np.zeros(0)]
    cue_maxima = np.zeros(len(cues))
    for kernel in _iter_kernel_batches(Landmarks(cues), words):
        word_maxima.append(kernel.max(axis=1))
        cue_maxima = np.maximum(cue_maxima, kernel.max(axis=0))
    return np.concatenate(word_maxima), cue_maxima


def _select_sentences_per_cue(
    sentence_ids: np.ndarray, codes: np.ndarray, cues: np.ndarray
) -> np.ndarray:
    """Select a capped number of sentences per cue, so that frequent cues do not dominate training."""
    indices = np.flatnonzero(np.isin(codes, cues))
    indices = indices[np.argsort(codes[indices], kind="stable")]
    ids_per_cue = np.split(sentence_ids[indices], find_run_starts(codes[indices])[1:])
    return np.unique(np.concatenate([ids[:_SENTENCES_PER_CUE] for ids in ids_per_cue]))


def _insert_random_letter(word: str, rng: np.random.Generator) -> str:
    """Insert a random letter into a word, so that the SVM learns to recognize obfuscated cues."""
    pos = rng.integers(1, max(2, len(word)))
    return word[:pos] + rng.choice(list(string.ascii_lowercase)) + word[pos:]


def _iter_kernel_batches(
    landmarks: Landmarks, words: Sequence[str]
) -> Iterator[np.ndarray]:
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        yield landmarks.kernel(words[start : start + _WORD_BATCH_SIZE])


def _sentence_kernels(
    landmarks: Landmarks, sentences: Sequence[set[str]]
) -> np.ndarray:
    kernel_sums = []
    for start in range(0, len(sentences), _SENTENCE_BATCH_SIZE):
        batch = sentences[start : start + _SENTENCE_BATCH_SIZE]
        row_by_word = {
            word: row for row, word in enumerate(sorted(set().union(*batch)))
        }
        kernels = np.concatenate(
            list(_iter_kernel_batches(landmarks, list(row_by_word)))
        )
        kernel_sums += [
            kernels[sorted(map(row_by_word.get, words))].sum(axis=0) for words in batch
        ]
    return np.array(kernel_sums)
