"""Test exact deduplication against SQL and hand-computed results, and the trie against a dict."""

import hashlib
import operator
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import exact_dedup, queries
from salesloom.llm.radix_trie import RadixTrie
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, fetch_sql_rows


def test_duplicate_groups_match_sql(spark, sample_dir):
    actual = queries.exact_copies(spark, sample_dir).collect()
    assert sort_rows(actual) == fetch_sql_rows(queries.EXACT_COPIES_SQL, sample_dir)


def test_keeps_longest_raw_text_among_nulls_blanks_and_duplicates(spark):
    actual = exact_dedup.exact_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(
        [
            *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)],
            *[(6, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True)],
            *[(doc_id, doc_id, 1, True) for doc_id in (4, 5, -8, 2**62, None)],
        ]
    )
    assert {row.text_sha256 for row in actual if row.keep_id == 3} == {
        hashlib.sha256().hexdigest()
    }


def test_keeps_one_row_for_identical_rows_and_ties(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "ab "),
        (None, " ab"),
        (None, "c"),
        (None, "d"),
        (2, "e"),
    ]
    docs = documents(spark, rows)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(2, "a b"), (2, "e"), (None, "c"), (None, "d")]
    assert sort_rows(row[:2] for row in deduplicated.collect()) == expected


def test_skew_and_trie_spills_do_not_affect_results(spark, like_large_tables):
    rows = [(n, "hot text" if n % 3 == 0 else f"text {n % 500}") for n in range(3_000)]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    actual = exact_dedup.exact_duplicates(
        documents(spark, rows, parts=5), trie_bytes=5_000
    )
    assert sorted(row[:3] for row in actual.collect()) == [
        (doc_id, ids_by_text[text][0], len(ids_by_text[text])) for doc_id, text in rows
    ]


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=6)), st.sampled_from([1, 40]), st.integers(0, 9_000)
)
def test_trie_grouping_matches_dict(tmp_path_factory, words, repeat_count, max_bytes):
    trie = RadixTrie(
        operator.add, max_bytes, str(tmp_path_factory.getbasetemp() / "spills")
    )
    expected = defaultdict(list)
    for index, word in enumerate(words):
        trie.insert("".join(letter * repeat_count for letter in word).encode(), [index])
        expected[word].append(index)
    assert sorted(map(sorted, trie.drain())) == sorted(expected.values())


def test_trie_spills_subtrees_to_disk_and_reloads_them(tmp_path):
    trie = RadixTrie(operator.add, 50_000, str(tmp_path))
    rng = random.Random(1)
    for key in [rng.randbytes(300) for _ in range(1_000)] * 2:
        trie.insert(key, 1)
    assert len(list(tmp_path.iterdir())) > 100
    assert list(trie.drain()) == [2] * 1_000
    assert not list(tmp_path.iterdir())
