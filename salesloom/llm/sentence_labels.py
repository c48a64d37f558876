"""Derive sentence-level labels from document-level labels.

Every sentence in a clean text is clean. A toxic label only implies that at least one sentence is
toxic. Those are assumed to be the sentences containing a cue word, i.e. a word that is
significantly overrepresented in toxic texts.
"""

import numpy as np
import pyarrow.compute as pc

from salesloom.llm.arrays import splitmix64
from salesloom.llm.words import Words

# Minimum ratio of a cue word's frequency in toxic texts to its frequency in clean texts.
MIN_CUE_RATIO = 8.0
STEM_LENGTH = 5

_SHINGLE_WORDS = 4
_NUM_MINHASHES = 3


def near_dedup_mask(texts: Words, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that share no MinHash with an earlier text of the same label.

    Near-duplicates of a toxic text would otherwise make each of its rare words look like a cue.
    """
    text_indices = texts.owners
    non_empty_indices = np.flatnonzero(texts.lengths)
    shingle_hashes = labels[text_indices].astype(np.uint64)
    for shift in range(_SHINGLE_WORDS):
        shifted_codes = np.where(
            np.roll(text_indices, -shift) == text_indices,
            np.roll(texts.codes, -shift),
            0,
        )
        shingle_hashes = splitmix64(shingle_hashes ^ shifted_codes.astype(np.uint64))
    # Truncated shingles at the end of a text are too common to indicate a duplicate.
    is_truncated = np.roll(text_indices, 1 - _SHINGLE_WORDS) != text_indices
    is_truncated[texts.offsets[non_empty_indices]] = False

    keep_mask = np.ones(len(labels), dtype=bool)
    for _ in range(_NUM_MINHASHES):
        shingle_hashes = splitmix64(shingle_hashes)
        masked_hashes = np.where(is_truncated, np.iinfo(np.uint64).max, shingle_hashes)
        minhashes = np.minimum.reduceat(masked_hashes, texts.offsets[non_empty_indices])
        keep_mask[
            np.delete(non_empty_indices, np.unique(minhashes, return_index=True)[1])
        ] = False
    return keep_mask


def find_cue_words(texts: Words, labels: np.ndarray) -> np.ndarray:
    """Return the vocabulary codes of the cue words, sorted by descending score.

    With few examples, each inflected form of an insult is too rare to detect, so counts are also
    aggregated by stem. A toxic text with no other cue then contributes those of its words that
    have a cue stem and occur in no clean text.
    """
    text_indices, codes, _ = texts.frequencies()
    cue_scores, clean_counts = _cue_statistics(
        codes, labels[text_indices], len(texts.vocabulary)
    )
    has_cue = np.zeros(len(labels), dtype=bool)
    has_cue[text_indices[cue_scores[codes] > 0]] = True

    stems = pc.utf8_slice_codeunits(
        texts.vocabulary, 0, STEM_LENGTH
    ).dictionary_encode()
    stem_codes = stems.indices.to_numpy()[codes]
    stem_scores, _ = _cue_statistics(
        stem_codes, labels[text_indices], len(stems.dictionary)
    )
    candidate_codes = codes[
        (stem_scores[stem_codes] > 0) & ((labels == 1) & ~has_cue)[text_indices]
    ]
    cue_scores[candidate_codes[clean_counts[candidate_codes] == 0]] = 1.0
    return np.argsort(-cue_scores, kind="stable")[: np.count_nonzero(cue_scores)]


def _cue_statistics(
    codes: np.ndarray, labels: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's log-likelihood ratio (0 for non-cues) and its count in clean texts."""
    clean_counts, toxic_counts = (
        np.bincount(codes[labels == label], minlength=vocab_size) for label in (0, 1)
    )
    total_counts = clean_counts + toxic_counts
    toxic_rate = (toxic_counts.sum() + 1) / (len(codes) + 2)
    llr = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / (np.maximum(total_counts, 1) * expected_rate)
        )
        for observed, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    # Multiple-testing correction: with this many sufficiently frequent words, chance alone
    # reaches roughly this log-likelihood ratio.
    threshold = np.log(2 + np.count_nonzero(total_counts > 2))
    is_cue = (llr > threshold) & (
        toxic_counts * (1 - toxic_rate) >= MIN_CUE_RATIO * clean_counts * toxic_rate
    )
    return np.where(is_cue, llr, 0.0), clean_counts
