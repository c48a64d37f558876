"""Feature extraction for the two co-training views: text content, and page metadata and layout.

All features are scaled to roughly [0, 1], so that one regularization penalty suits them all.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.documents import text_or_empty
from salesloom.llm.words import Words
from salesloom.llm.workers import to_byte_strings

WORD_BINS = 128
METADATA_BINS = {"source": 32, "lang": 8}

# Scale down source and language so they have little effect unless many examples support it.
_METADATA_SCALE = 0.1
_LOG_SCALE = 0.1
# Character classes for layout features: separators, symbols, punctuation, capitals, digits, spaces.
_CHAR_CLASSES = tuple(
    chars.encode()
    for chars in (
        "|<>[]{}/\\=_",
        "#$%&*@^~+`",
        ".,;:",
        "!?",
        string.ascii_uppercase,
        string.digits,
        " \t",
    )
)


def view_input_columns(docs: DataFrame) -> list[Column]:
    """Return the input columns for both views. Missing metadata columns are treated as null."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in docs.columns else F.lit(None)).try_cast(
            data_type
        )

    return [
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.greatest(column_or_null("n_chars", "long"), F.lit(0)).alias("n_chars"),
        *(
            F.pmod(F.xxhash64(column_or_null(name, "string")), F.lit(bins)).alias(name)
            for name, bins in METADATA_BINS.items()
        ),
    ]


def extract_view_features(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return a float16 feature matrix per view for a batch of `view_input_columns`."""
    views = {
        "content": _extract_content_features(batch["text"]),
        "page": _extract_page_features(batch),
    }
    return {name: features.astype(np.float16) for name, features in views.items()}


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute hashed term frequencies, word shape statistics and repetition rates."""
    words = Words.of(texts)
    num_docs = len(texts)
    doc_lengths = np.maximum(words.lengths, 1)
    doc_indices, codes, counts = words.frequencies()
    term_freqs = counts / doc_lengths[doc_indices]

    def mean_per_doc(values: pa.Array) -> np.ndarray:
        return np.bincount(
            doc_indices,
            term_freqs * values.to_numpy(zero_copy_only=False)[codes],
            num_docs,
        )

    stripped = pc.ascii_rtrim(words.vocabulary, ".,;:")
    bins = (words.hashes() % np.uint64(WORD_BINS)).astype(np.int64)
    hashed_freqs = np.bincount(
        doc_indices * WORD_BINS + bins[codes], term_freqs, num_docs * WORD_BINS
    )
    word_docs = words.owners
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        word_docs[1:] == word_docs[:-1]
    )
    return np.column_stack(
        [
            hashed_freqs.reshape(num_docs, WORD_BINS),
            mean_per_doc(pc.utf8_is_alpha(stripped)),
            mean_per_doc(pc.utf8_is_upper(stripped)),
            mean_per_doc(pc.utf8_is_lower(stripped)),
            np.log1p(mean_per_doc(pc.utf8_length(stripped))) * _LOG_SCALE,
            np.bincount(doc_indices, minlength=num_docs) / doc_lengths,
            np.bincount(doc_indices, term_freqs * (counts - 1), num_docs) / doc_lengths,
            np.bincount(word_docs[1:][repeats_previous], minlength=num_docs)
            / doc_lengths,
        ]
    )


def _extract_page_features(batch: pa.RecordBatch) -> np.ndarray:
    """Compute non-lexical features: source, language, declared and compressed size, and layout."""
    codec = pa.Codec("snappy")
    page_stats = np.array(
        [
            (
                len(page),
                page.count(b"\n") + 1,
                len(codec.compress(page)),
                *(
                    len(page) - len(page.translate(None, chars))
                    for chars in _CHAR_CLASSES
                ),
            )
            for page in to_byte_strings(batch["text"])
        ]
    )
    num_bytes = page_stats[:, 0]
    num_lines = page_stats[:, 1]
    sizes = np.column_stack(
        [batch["n_chars"].to_numpy(), num_bytes, num_lines, num_bytes / num_lines]
    )
    one_hot_metadata = [
        np.eye(bins)[batch[name].to_numpy()] for name, bins in METADATA_BINS.items()
    ]
    return np.column_stack(
        [
            *(one_hot * _METADATA_SCALE for one_hot in one_hot_metadata),
            np.log1p(sizes) * _LOG_SCALE,
            np.sqrt(
                np.minimum(page_stats[:, 2:] / np.maximum(num_bytes, 1)[:, None], 1)
            ),
        ]
    )
