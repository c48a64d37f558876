"""Split texts into sentences of normalized words, undoing common word obfuscations."""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesloom.llm.arrays import concat_ranges
from salesloom.llm.words import Words

# Longer runs of words without terminal punctuation are split into several sentences.
MAX_SENTENCE_WORDS = 24
# Minimum number of consecutive single letters to treat as one spaced-out word.
MIN_SPACED_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """`words` has one entry per sentence; text `i` has the sentences `offsets[i]:offsets[i+1]`."""

    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split valid UTF-8 texts into sentences, lowercasing words and stripping non-letters."""
        raw_words = Words.of(texts)
        trimmed = pc.ascii_rtrim(raw_words.vocabulary, ".!?")
        is_sentence_end = pc.not_equal(trimmed, raw_words.vocabulary).to_numpy(
            zero_copy_only=False
        )
        is_sentence_start = np.append(True, is_sentence_end[raw_words.codes])
        is_sentence_start[raw_words.offsets] = True
        boundaries = np.flatnonzero(is_sentence_start)
        chunk_counts = -(-np.diff(boundaries) // MAX_SENTENCE_WORDS)
        chunk_offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            * MAX_SENTENCE_WORDS
        )
        starts = np.append(
            np.repeat(boundaries[:-1], chunk_counts) + chunk_offsets,
            len(raw_words.codes),
        )

        normalized = _merge_spaced_letters(
            raw_words.respelled(_strip_non_letters(raw_words.vocabulary))
        )
        return cls(
            replace(normalized, offsets=starts),
            np.searchsorted(starts, raw_words.offsets),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each sentence belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def by_text(self) -> Words:
        """Return the words grouped by text instead of by sentence."""
        return replace(self.words, offsets=self.words.offsets[self.offsets])


def merge_split_words(words: Words, split_pairs: Sequence[tuple[str, str]]) -> Words:
    """Replace the first word of each adjacent pair listed in `split_pairs` with the merged word."""

    def is_in(values: pa.Array, value_set: list[str]) -> np.ndarray:
        return pc.is_in(values, pa.array(value_set, values.type)).to_numpy(
            zero_copy_only=False
        )

    is_second_part = is_in(words.vocabulary, [second for _, second in split_pairs])[
        words.codes
    ]
    is_pair_end = np.append(is_second_part, False)
    is_pair_end[words.offsets] = False
    positions = np.flatnonzero(is_pair_end) - 1
    parts = [
        words.vocabulary.take(words.codes[positions + offset]) for offset in (0, 1)
    ]
    bigrams = pc.binary_join_element_wise(*parts, pa.scalar(" ", words.vocabulary.type))
    is_match = is_in(bigrams, list(map(" ".join, split_pairs)))
    merged_words = pc.replace_substring(bigrams.filter(is_match), " ", "")
    return _replace_words(words, positions[is_match], merged_words)


def _strip_non_letters(words: pa.Array) -> pa.Array:
    trimmed = pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
    needs_cleaning = pc.invert(pc.utf8_is_alpha(trimmed))
    cleaned = pc.replace_substring_regex(trimmed.filter(needs_cleaning), r"\PL+", "")
    return pc.replace_with_mask(trimmed, needs_cleaning, cleaned)


def _merge_spaced_letters(words: Words) -> Words:
    """Replace the first letter in each run of single letters with the word that the run spells."""
    is_letter = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    continues_run = np.append(False, is_letter) & np.append(is_letter, False)
    continues_run[words.offsets] = False
    starts = np.flatnonzero(is_letter & ~continues_run[:-1])
    lengths = np.flatnonzero(is_letter & ~continues_run[1:]) + 1 - starts
    starts = starts[lengths >= MIN_SPACED_LETTERS]
    lengths = lengths[lengths >= MIN_SPACED_LETTERS]

    letters = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    runs = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(lengths)), letters)
    return _replace_words(
        words, starts, pc.binary_join(runs, pa.scalar("", letters.type))
    )


def _replace_words(
    words: Words, positions: np.ndarray, replacements: pa.Array
) -> Words:
    codes = words.codes.copy()
    codes[positions] = len(words.vocabulary) + np.arange(len(positions))
    return Words(
        pa.concat_arrays([words.vocabulary, replacements]), codes, words.offsets
    )
