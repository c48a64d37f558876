"""BM25 weights and an inverted index over the documents of one shard."""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesloom.llm.arrays import concat_ranges, lengths_to_offsets
from salesloom.llm.words import Words

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1 = 1.2
B = 0.75


@dataclass(frozen=True)
class CorpusStats:
    documents: int
    words: int

    def weights(
        self, doc_freqs: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute BM25 weights from document frequencies, term frequencies and document lengths."""
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (
            1 - B + B * doc_lengths * self.documents / max(1, self.words)
        )
        return idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)


def normalize_terms(words: Words) -> Words:
    """Lowercase the words and strip leading and trailing punctuation."""
    return words.respelled(pc.ascii_trim(pc.ascii_lower(words.vocabulary), punctuation))


def lookup_doc_freqs(hashes: np.ndarray, shared_terms: pa.StructArray) -> np.ndarray:
    """Look up document frequencies in a sorted (`term`, `holders`) array. Missing terms get 0."""
    terms, doc_freqs = (column.to_numpy() for column in shared_terms.flatten())
    indices = np.searchsorted(terms, hashes)
    return np.append(doc_freqs, 0)[indices] * (np.append(terms, 0)[indices] == hashes)


class Bm25Index:
    """Inverted index that scores all documents in a shard, using one of them as the query.

    If the shard is part of a larger corpus, `corpus` holds the global statistics and shared terms.
    """

    def __init__(
        self, words: Words, corpus: tuple[CorpusStats, pa.StructArray] | None = None
    ):
        self._size = len(words.lengths)
        docs, terms, term_freqs = words.frequencies()
        doc_freqs = np.bincount(terms, minlength=len(words.vocabulary))
        # Skip terms that occur in only one document, since they cannot match another.
        doc_freqs[doc_freqs == 1] = 0
        is_shared = doc_freqs[terms] > 0
        docs = docs[is_shared]
        terms = terms[is_shared]
        term_freqs = term_freqs[is_shared]

        stats = CorpusStats(self._size, len(words.codes))
        corpus_doc_freqs = doc_freqs
        if corpus is not None:
            stats, shared_terms = corpus
            corpus_doc_freqs = lookup_doc_freqs(
                words.hashes().view(np.int64), shared_terms
            )
        weights = stats.weights(
            corpus_doc_freqs[terms], term_freqs, words.lengths[docs]
        )
        self._doc_offsets = lengths_to_offsets(np.bincount(docs, minlength=self._size))
        self._doc_terms = terms

        term_order = np.sort(terms << 32 | np.arange(len(terms))) & 0xFFFFFFFF
        self._posting_starts = lengths_to_offsets(doc_freqs)
        self._posting_sizes = doc_freqs
        self._posting_docs = docs[term_order]
        self._posting_weights = weights[term_order]

    def scores(self, query_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of `query_doc` as the query."""
        terms = self._doc_terms[
            self._doc_offsets[query_doc] : self._doc_offsets[query_doc + 1]
        ]
        postings = concat_ranges(
            self._posting_starts[terms], self._posting_sizes[terms]
        )
        docs = self._posting_docs[postings]
        weights = self._posting_weights[postings]
        return np.bincount(docs, weights, self._size)
