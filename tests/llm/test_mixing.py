"""Tests for proportional fairness of the mixing schedule and the documents it selects."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import mixing, pfair, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def make_corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(spark, [(n, "text", source) for n, source in enumerate(sources)])


def assert_proportional_to_weights(sources_in_order, weights):
    counts = Counter()
    total = sum(map(Fraction, weights.values()))
    for num_slots, source in enumerate(sources_in_order, start=1):
        counts[source] += 1
        assert all(
            abs(counts[key] - num_slots * weights[key] / total) < 1 for key in weights
        )


def reference_schedule(weights, num_slots):
    """Yield the earliest-deadline-first schedule, comparing all sources at every slot."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    periods = [sum(exact_weights) / weight for weight in exact_weights]
    counts = [0] * len(weights)
    for slot in range(num_slots):
        windows = [
            (math.ceil((block + 1) * period), source, math.floor(block * period))
            for source, (block, period) in enumerate(zip(counts, periods, strict=True))
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        yield source, counts[source], release, deadline, slot
        counts[source] += 1


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=8))
def test_each_source_stays_within_one_block_of_its_share(weights):
    shares = pfair.SourceShares(weights)
    schedule = pfair.earliest_deadline_first(
        shares, [0] * len(weights), range(2 * shares.total)
    )
    assert_proportional_to_weights(
        [source for source, *_ in schedule], dict(enumerate(weights))
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 9) | st.integers(1, 300), min_size=1, max_size=12))
def test_block_counts_match_reference_at_any_slot(weights):
    shares = pfair.SourceShares(weights)
    counts = [0] * len(weights)
    for source, *_, slot in reference_schedule(weights, 120):
        assert (
            pfair.count_scheduled_blocks(
                shares, slot, pfair.find_last_slot_by_backlog(shares, 0, slot)
            )
            == counts
        )
        counts[source] += 1


@pytest.mark.parametrize("stretch_slots", [97, 5_000])
def test_partitioned_schedule_matches_reference_with_unrounded_weights(
    spark, stretch_slots
):
    weights = [
        0.4142135623,
        1 / 3,
        0.1,
        0.1,
        0.0271828,
        0.004,
        0.0011,
        0.0007,
        1e-7,
        1e-30,
    ]
    schedule_df = pfair.assign_slots(
        spark, pfair.SourceShares(weights), 1_500, stretch_slots
    ).orderBy("slot")
    assert schedule_df.collect() == list(reference_schedule(weights, 1_500))


def test_long_schedule_meets_exact_quotas_for_small_sources(spark):
    quotas = [400_003, 199_999, 14, 8, 1]
    schedule_df = pfair.assign_slots(spark, pfair.SourceShares(quotas), sum(quotas))
    on_time_counts_df = (
        schedule_df.filter("release <= slot AND slot < deadline")
        .groupBy("source_no")
        .count()
    )
    assert sorted(on_time_counts_df.collect()) == list(enumerate(quotas))


def test_weights_convert_to_exact_integer_shares():
    assert pfair.SourceShares([0.5, 0.3, 0.2]).parts == [5, 3, 2]
    assert pfair.SourceShares([1e-9, 1]).parts == [1, 10**9]


def test_schedule_is_proportional_until_a_source_is_exhausted(spark, like_large_tables):
    docs = make_corpus(spark, web=900, books=300, code=41, spam=10, unnamed=5)
    weights = {"web": 5, "books": 3, "code": 1, "spam": 0}
    schedule_df = mixing.build_schedule(docs, weights, block_docs=2)
    rows = schedule_df.collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: (row.slot, row.place)
    )
    source_by_slot = {row.slot: row.source for row in selected}

    assert len(rows) == 1_256
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert_proportional_to_weights(source_by_slot.values(), weights)
    assert Counter(row.source for row in selected) == {
        "web": 218,
        "books": 132,
        "code": 41,
    }
    assert all(row.release <= row.slot < row.deadline for row in selected)
    mixed_df = mixing.apply_schedule(docs, schedule_df)
    assert mixed_df.dtypes == docs.dtypes
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in selected
    ]

    repartitioned_df = mixing.build_schedule(docs.repartition(7), weights, block_docs=2)
    assert sorted(repartitioned_df.collect()) == sorted(rows)


def test_even_schedule_downsamples_only_the_largest_sources(spark):
    schedule_df = mixing.build_even_schedule(
        make_corpus(spark, hot=600, big=300, small=99, tiny=1), 0.5, 1
    )
    counts = Counter(row.source for row in schedule_df.filter("selected").collect())
    assert counts == {"hot": 200, "big": 200, "small": 99, "tiny": 1}


def test_balanced_sample_is_fully_selected(spark, sample_dir):
    assert queries.source_mix(spark, sample_dir).filter("NOT selected").isEmpty()


@pytest.mark.parametrize(
    "sizes", [{"only": 41}, {"web": 200, "books": 200, "stray": 1}]
)
def test_single_or_tiny_source_drops_no_documents(spark, sizes):
    schedule_df = mixing.build_tempered_schedule(make_corpus(spark, **sizes))
    assert (
        Counter(row.source for row in schedule_df.filter("selected").collect()) == sizes
    )


def test_only_sources_above_typical_size_are_tempered():
    small_sources = dict.fromkeys("abcd", 100)
    assert mixing.compute_tempered_weights(
        small_sources | {"hot": 400}
    ) == small_sources | {"hot": 283}


def test_sample_mix_is_proportional_to_weights(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    source_by_slot = dict(
        sorted((row.slot, row.source) for row in rows if row.selected)
    )
    assert len(rows) == queries.read_table(spark, sample_dir, "documents").count()
    assert_proportional_to_weights(
        source_by_slot.values(),
        {row.source: round(row.weight * len(source_by_slot)) for row in rows},
    )


def test_null_sources_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    schedule_df = mixing.build_schedule(docs, {None: 1.0})
    assert schedule_df.count() == len(set(EDGE_CASE_ROWS))
    assert mixing.apply_schedule(docs, schedule_df).count() == len(EDGE_CASE_ROWS)
    assert mixing.build_even_schedule(documents(spark, [])).collect() == []
    assert mixing.build_schedule(docs, {"absent": 1}).filter("selected").isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mixing.build_schedule(docs, {"web": -1})
