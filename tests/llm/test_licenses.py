"""Test template automata against regular expressions, and license scanning on synthetic notices."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import licenses, queries
from salesloom.llm.template_automaton import TemplateAutomaton
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, fetch_sql_rows

# The company name is fictional.
BSD_LICENSE_TEXT = """
 * Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 *  - Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 *  2) Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials provided
 *    with the distribution.
 *  - Neither the name of Example Oars & Sails, Ltd. nor the names of its contributors may be used
 *    to endorse or promote products derived from this software without specific prior written
 *    permission.
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE OARS "AS IS"
"""

# Pairs of a template markup fragment and the equivalent regex, where each letter is one token.
TEMPLATE_PARTS = st.recursive(
    st.sampled_from(
        [
            (" a ", "a"),
            (" B, ", "b"),
            ('<<var;name="x";match=".{1,2}">>', ".{1,2}"),
            ('<<var;name="x";match=".{0,1}">>', ".?"),
            ('<<var;name="x";original="c";match="c|a b">>', "(c|ab)"),
        ]
    ),
    lambda children: st.lists(children, max_size=3).map(
        lambda parts: (
            f"<<beginOptional>>{''.join(markup for markup, _ in parts)}<<endOptional>>",
            f"({''.join(pattern for _, pattern in parts)})?",
        )
    ),
    max_leaves=5,
)


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@settings(deadline=None)
@given(
    st.lists(TEMPLATE_PARTS, max_size=3),
    st.lists(TEMPLATE_PARTS, max_size=3),
    st.text("abc", max_size=12),
)
def test_automaton_matches_equivalent_regex(prefix, suffix, text):
    markup, pattern = map("".join, zip(*prefix, (" a ", "a"), *suffix, strict=True))
    expected, last_end = [], 0
    for start in range(len(text)):
        ends = [
            end
            for end in range(len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        if start >= last_end and ends:
            expected.append((start, last_end := max(ends)))
    assert (
        list(TemplateAutomaton(markup).find([letter.encode() for letter in text]))
        == expected
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>",
        "a <<endOptional>>",
        "a <<var>>",
        'a <<var;match="(b|c)+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_required_text_determines_labels_and_score(spark):
    cases = [
        (BSD_LICENSE_TEXT, ["bsd-3-clause"], 1.0),
        (
            re.sub("Neither.*permission", "", BSD_LICENSE_TEXT, flags=re.DOTALL),
            ["bsd-2-clause"],
            1.0,
        ),
        (BSD_LICENSE_TEXT.replace("must retain", "need not retain"), [], 0.0),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], 0.35),
        (
            "Available under a Creative Commons Attribution-ShareAlike",
            ["cc-by-sa"],
            0.35,
        ),
        ("// SPDX-License-Identifier: LGPL-2.1", ["lgpl"], 0.3),
        (
            "w " * 50_000 + "MIT_License. All rights reserved",
            ["all-rights-reserved", "mit"],
            0.15,
        ),
        ("submit license, MIT licenses, mit license", [], 0.0),
    ]
    docs = documents(spark, enumerate(text for text, _, _ in cases))
    actual = sorted(licenses.scan_licenses(docs).collect())
    assert [(row.labels, row.score) for row in actual] == [case[1:] for case in cases]


def test_license_mentions_match_naive_phrase_search(spark, sample_dir):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    expected = []
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents", sample_dir
    ):
        tokens = tokenize(text)
        labels_by_position = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(tokens))
            if tokens[start : start + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        base_labels = ",".join(sorted(set(labels_by_position.values())))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(labels_by_position),
                *position_bounds,
                base_labels,
            )
        )

    actual = queries.license_mentions(spark, sample_dir).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    assert all(
        label in row.labels for row in actual for label in row.base_labels.split(",")
    )


def test_edge_case_rows_and_empty_input(spark):
    actual = licenses.scan_licenses(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (doc_id, len(tokenize(text)), [], [], 0.0) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()
