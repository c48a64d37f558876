"""Detect license texts, notices and names in documents using template automata."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.documents import select_id_and_text
from salesloom.llm.license_templates import TEMPLATES, LicenseTemplate
from salesloom.llm.template_automaton import TemplateAutomaton, license_words
from salesloom.llm.workers import (
    Batches,
    to_byte_strings,
    map_batches,
    iter_text_chunks,
)

# A match of at least this many words is conclusively a license statement, not just a mention.
MIN_CONCLUSIVE_WORDS = 20

_RESULT_SCHEMA = (
    "doc_id long, n_words long,"
    " matches array<struct<template: string, label: string, start: long, end: long>>"
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "template": pa.string(),
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find the spans in each document that exactly match all required text of a template.

    Returns one row per input row, including duplicates and rows with a null id:

    - `doc_id` and `n_words`.
    - `matches`: template, label and word span (zero-based, end exclusive), ordered by position.
      Of the matches that start at the same word, only the longest are kept, so that CC BY-NC is
      not also reported as CC BY.
    - `labels`: the distinct labels of the matches, sorted.
    - `score`: the length of the longest match divided by `MIN_CONCLUSIVE_WORDS`, capped at 1.

    Null or empty text yields no words, no matches and a score of 0. Texts are scanned in full, in
    a single pass with no shuffle.
    """
    automata = {template: TemplateAutomaton(template.markup) for template in templates}
    matches_df = map_batches(
        select_id_and_text(docs), partial(_scan, automata), _RESULT_SCHEMA
    )
    max_length = F.array_max(
        F.transform("matches", lambda match: match["end"] - match["start"])
    )
    return matches_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.least(
                F.coalesce(max_length, F.lit(0)) / MIN_CONCLUSIVE_WORDS, F.lit(1.0)
            ),
        }
    )


def _scan(
    automata: dict[LicenseTemplate, TemplateAutomaton], batches: Batches
) -> Batches:
    required_words = frozenset().union(
        *(automaton.required for automaton in automata.values())
    )
    for chunk in iter_text_chunks(batches):
        word_counts, matches = [], []
        for words in map(license_words, to_byte_strings(chunk["text"])):
            present_words = required_words.intersection(words)
            candidates = sorted(
                (*span, template)
                for template, automaton in automata.items()
                if automaton.required <= present_words
                for span in automaton.find(words)
            )
            max_end_by_start = {start: end for start, end, _ in candidates}
            word_counts.append(len(words))
            matches.append(
                [
                    (template.name, template.label, start, end)
                    for start, end, template in candidates
                    if end == max_end_by_start[start]
                ]
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": pa.array(word_counts, pa.int64()),
                "matches": pa.array(matches, _MATCHES_TYPE),
            }
        )
