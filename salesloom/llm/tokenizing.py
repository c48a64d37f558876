"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import string
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesloom.llm.words import WordCache, Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# A plain word consists of Latin-1 letters followed by optional punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_LOWERCASE_LETTERS = frozenset(_LETTERS.lower())
_WORD_CACHE_SIZE = 200_000
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())
_PROBE_TEXT = " ".join(
    [
        " It's 42\tweiße  Ökobäume,\n(said) \vTHE\r\nOwl?! \f",
        *(f"{letter}an{letter}" for letter in _LETTERS),
        *(f"Word{mark}" for mark in _PUNCTUATION),
    ]
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class TextEncoder:
    """Encodes valid UTF-8 texts without adding special tokens.

    A tokenizer that lowercases, drops whitespace and splits letters from punctuation gives a word
    the same ids regardless of context. If a probe text confirms this, each distinct word is
    encoded only once and cached. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        # Map each letter to the pre-tokenized form the model expects, e.g. its byte-level symbols.
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._spellings = {
            ord(letter): (
                pre_tokenizer.pre_tokenize_str(letter)[0][0]
                if pre_tokenizer
                else letter
            )
            for letter in _LOWERCASE_LETTERS
        }
        self._known: WordCache[bytes] = WordCache(_WORD_CACHE_SIZE)
        self._is_wordwise = self._by_word(Words.of(pa.array([_PROBE_TEXT]))) == [
            self._of_text(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array, words: Words) -> list[bytes]:
        """Return the serialized token ids of each text, given the texts and their words."""
        if self._is_wordwise:
            return self._by_word(words)
        return [self._of_text(text) for text in texts.to_pylist()]

    def _by_word(self, words: Words) -> list[bytes]:
        suffixes = pc.utf8_ltrim(words.vocabulary, _LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        normalized = pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, _PUNCTUATION))
        parts = pc.if_else(is_plain, normalized, words.vocabulary), pc.if_else(
            is_plain, suffixes, ""
        )
        token_ids = pc.binary_join_element_wise(
            *map(self._of_parts, parts), _EMPTY_BYTES
        ).take(words.codes)
        _, offsets_buffer, data_buffer = token_ids.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[words.offsets]
        return [
            data_buffer[start:end].to_pybytes() for start, end in pairwise(text_offsets)
        ]

    def _of_parts(self, parts: pa.Array) -> pa.Array:
        dict_encoded = parts.dictionary_encode()
        token_ids = self._known.results(
            dict_encoded.dictionary, lambda words: map(self._of_word, words)
        )
        return pa.array(token_ids, _EMPTY_BYTES.type).take(dict_encoded.indices)

    def _of_word(self, word: str) -> bytes:
        if _LOWERCASE_LETTERS.issuperset(word):
            tokens = self._model.tokenize(word.translate(self._spellings))
            return array("I", [token.id for token in tokens]).tobytes()
        return self._of_text(word)

    def _of_text(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()
