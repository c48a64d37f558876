"""The gap-weighted subsequence kernel between words, and its Nyström approximation.

Two words are similar if they share three-character subsequences, with both word boundaries
counting as characters. Each occurrence is weighted by `DECAY` raised to the number of skipped
characters, which makes the kernel robust to character insertions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from salesloom.llm.arrays import concat_ranges, lengths_to_offsets, find_run_starts

DECAY = 0.7
MAX_SKIPPED = 3
# The normalized kernel is raised to this power, which pushes unrelated words close to zero.
DEGREE = 3

# Subsequences are identified by a hash of this width, using one odd multiplier per character.
_HASH_BITS = 22
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SKIP_BITS = MAX_SKIPPED.bit_length()
_SKIP_WEIGHTS = DECAY ** np.arange(2**_SKIP_BITS)
_MIN_EIGENVALUE = 1e-6


class _SubsequenceVectors(NamedTuple):
    """L2-normalized sparse vectors in COO format: word index, subsequence hash and weight."""

    words: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


class Landmarks:
    """Fixed reference words for kernel evaluation, with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        vectors = _vectorize_subsequences(self.words)
        order = np.argsort(vectors.hashes, kind="stable")
        starts = find_run_starts(vectors.hashes[order])
        self._holders = vectors.words[order]
        self._weights = vectors.weights[order]
        # Posting list 0 is empty and is used for subsequences that occur in no landmark.
        self._list_sizes = np.diff([0, *starts, len(order)]).astype(np.int64)
        self._list_starts = lengths_to_offsets(self._list_sizes)
        self._list_of_hash = np.zeros(2**_HASH_BITS, np.min_scalar_type(len(starts)))
        self._list_of_hash[vectors.hashes[order][starts]] = np.arange(
            1, len(starts) + 1
        )

    def __reduce__(self) -> tuple[type, tuple[list[str]]]:
        return Landmarks, (self.words,)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks, with values in [0, 1]."""
        vectors = _vectorize_subsequences(words)
        list_ids = self._list_of_hash[vectors.hashes]
        matched = np.flatnonzero(list_ids)
        sizes = self._list_sizes[list_ids[matched]]
        postings = concat_ranges(self._list_starts[list_ids[matched]], sizes)
        flat_indices = (
            np.repeat(vectors.words[matched] * len(self.words), sizes)
            + self._holders[postings]
        )
        products = np.repeat(vectors.weights[matched], sizes) * self._weights[postings]
        cosines = np.bincount(flat_indices, products, len(words) * len(self.words))
        kernel_values = cosines.astype(float)
        for _ in range(DEGREE - 1):
            kernel_values *= cosines
        return kernel_values.reshape(len(words), len(self.words))

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps rows of `kernel` to Nyström features.

        Inner products of these features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        keep_mask = eigenvalues > _MIN_EIGENVALUE
        return eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])


def _vectorize_subsequences(words: Sequence[str]) -> _SubsequenceVectors:
    chars = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32
    )
    char_to_word = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    first, second, third = (chars * multiplier for multiplier in _HASH_MULTIPLIERS)

    occurrences = []
    for num_skipped in range(MAX_SKIPPED + 1):
        span = num_skipped + 2
        starts = np.flatnonzero(char_to_word[:-span] == char_to_word[span:])
        base_keys = char_to_word[starts] << (_HASH_BITS + _SKIP_BITS) | num_skipped
        endpoint_hashes = first[starts] + third[starts + span]
        for middle in range(1, span):
            hashes = (endpoint_hashes + second[starts + middle]) >> np.uint32(
                32 - _HASH_BITS
            )
            occurrences.append(base_keys | hashes << np.uint32(_SKIP_BITS))

    sorted_keys = np.sort(np.concatenate(occurrences))
    starts = find_run_starts(sorted_keys >> _SKIP_BITS)
    weights = np.add.reduceat(_SKIP_WEIGHTS[sorted_keys & (2**_SKIP_BITS - 1)], starts)
    entries = sorted_keys[starts] >> _SKIP_BITS
    word_indices = entries >> _HASH_BITS
    norms = np.sqrt(np.bincount(word_indices, weights * weights))
    return _SubsequenceVectors(
        word_indices, entries & (2**_HASH_BITS - 1), weights / norms[word_indices]
    )
