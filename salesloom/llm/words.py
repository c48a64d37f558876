"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Generic, Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesloom.llm.arrays import tally
from salesloom.llm.workers import to_byte_strings

Result = TypeVar("Result")

_WORD_BATCH_SIZE = 256
_MAX_CACHED_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Tokenized texts. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        words = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
            words = words.filter(~is_empty)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry in `codes` belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        words = to_byte_strings(self.vocabulary)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, code, count) arrays, sorted by text and code."""
        packed_keys, counts = tally((self.owners << 32) | self.codes)
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts

    def respelled(self, spellings: pa.Array) -> Self:
        """Return a copy with the vocabulary replaced by `spellings`, merging duplicate entries."""
        encoded = spellings.dictionary_encode()
        return type(self)(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )


class WordCache(Generic[Result]):
    """Caches an expensive per-word result for the first `capacity` words seen.

    Entries are never evicted, since frequent words tend to appear early.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._known: dict[bytes, Result] = {}

    def results(
        self, vocabulary: pa.Array, compute: Callable[[list[str]], Iterable[Result]]
    ) -> list[Result]:
        """Return the result for each distinct word in `vocabulary`, calling `compute` on cache misses."""
        words = to_byte_strings(vocabulary)
        results = list(map(self._known.get, words))
        missing_indices = [i for i, result in enumerate(results) if result is None]
        for start in range(0, len(missing_indices), _WORD_BATCH_SIZE):
            batch_indices = missing_indices[start : start + _WORD_BATCH_SIZE]
            new_words = [words[i] for i in batch_indices]
            new_results = list(compute([word.decode() for word in new_words]))
            for i, result in zip(batch_indices, new_results, strict=True):
                results[i] = result
            if len(self._known) < self._capacity:
                entries = zip(new_words, new_results, strict=True)
                self._known.update(
                    entry
                    for entry in entries
                    if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
                )
        return results
