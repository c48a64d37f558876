"""Test line deduplication and its column expressions against a reference Levenshtein distance."""

import random
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesloom.llm import edit_distance, line_dedup, long_lines, queries
from salesloom.operators import lookups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    reference_connected_components,
    fetch_sql_rows,
)


def levenshtein(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, text, num_edits, alphabet="abé😀"):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text or "a"


def brute_force_dedup(rows, max_edits, chars_per_edit):
    lines_by_pos = {
        (doc_id, line_no): line.strip(" \t\r")
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate(text.split("\n"))
    }
    first_pos = {line: pos for pos, line in reversed(lines_by_pos.items()) if line}
    edges = [
        (first_pos[a], first_pos[b])
        for a, b in combinations(sorted(first_pos, key=len), 2)
        if len(b) - len(a) <= (threshold := min(max_edits, len(a) // chars_per_edit))
        and levenshtein(a, b) <= threshold
    ]
    components = reference_connected_components(first_pos.values(), edges)
    canonical_pos = {
        pos: components[first_pos[line]] if line else pos
        for pos, line in lines_by_pos.items()
    }
    for doc_id, text in rows:
        lines = list(enumerate(text.split("\n")))
        removed = [
            (n, *canonical_pos[doc_id, n])
            for n, _ in lines
            if canonical_pos[doc_id, n] != (doc_id, n)
        ]
        deduplicated_text = "\n".join(
            line for n, line in lines if canonical_pos[doc_id, n] == (doc_id, n)
        )
        yield doc_id, deduplicated_text, len(lines), len(removed), removed


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_banded_distance_is_exact_and_filters_have_no_false_negatives(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("abé😀"[: n % 4 + 1], k=rng.randint(1, 24)))
        for n in range(1_500)
    ]
    pairs = [
        sorted((text, apply_random_edits(rng, text, rng.randint(0, 7))), key=len)
        for text in texts
    ]
    a, b = (edit_distance.to_code_points(F.col(name)) for name in "ab")
    index_keys, probe_keys = (
        edit_distance.segment_keys(F.col(n), F.length(n), max_edits) for n in "ab"
    )
    sketch_diff = edit_distance.bigram_sketch(a).bitwiseXOR(
        edit_distance.bigram_sketch(b)
    )
    passes_filters = (
        F.arrays_overlap(F.slice(index_keys, 1, max_edits + 1), probe_keys)
        & F.arrays_overlap(
            *(edit_distance.projection_keys(chars, max_edits) for chars in (a, b))
        )
        & (F.bit_count(sketch_diff) <= 4 * max_edits)
    )
    actual = spark.createDataFrame(pairs, "a string, b string").select(
        "a",
        "b",
        edit_distance.banded_distance(*rng.sample([a, b], 2), max_edits),
        passes_filters,
    )
    for shorter, longer, distance, is_candidate in actual.collect():
        assert distance == min(levenshtein(shorter, longer), max_edits + 1)
        assert is_candidate or distance > max_edits


@pytest.mark.parametrize(
    ("max_edits", "tile_lines", "broadcast"), [(2, 1_000, 2**24), (3, 5, 0)]
)
def test_duplicate_clusters_match_brute_force(
    spark, monkeypatch, max_edits, tile_lines, broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast)
    rng = random.Random(max_edits)
    base_lines = [generate_text(rng, rng.randint(1, 6)) for _ in range(30)]
    base_lines += [
        f"Posted by the editor {generate_text(rng, 2)}" for _ in range(15)
    ] + ["Read more"] * 20
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.choice([0, 1, 2, 4]))
        for _ in range(240)
    ]
    rows = [(n, "\n".join([*lines[n::60], " ", f"\t{lines[n]}\r"])) for n in range(60)]
    actual = line_dedup.deduplicate_lines(
        documents(spark, rows), max_edits, 6, tile_lines
    )
    assert sorted(actual.collect()) == list(brute_force_dedup(rows, max_edits, 6))


def test_edit_threshold_scales_with_line_length(spark):
    rng = random.Random(5)
    line = generate_text(rng, 40)
    pairs = [(f"{line} harbour {line}", f"{line} windmill {line}", True)]
    for length in (59, 60, 79, 80, 159, 160, 319, 640, 2_000):
        for edits in (length // 20, length // 20 + 1):
            for replaced_chars in (0, 1):
                # Deliberately corrupt the line at evenly spaced positions.
                chars = list(line := generate_text(rng, length)[: length - 1] + "é")
                for edit_index in reversed(range(edits)):
                    pos = edit_index * (length // edits) + 5
                    chars[pos : pos + replaced_chars] = "😀"
                pairs.append((line, "".join(chars), edits == length // 20))
    rows = [(n, "\n".join(rng.sample(pair[:2], 2))) for n, pair in enumerate(pairs)]
    actual = sorted(line_dedup.deduplicate_lines(documents(spark, rows)).collect())
    assert [row.n_removed for row in actual] == [
        is_near_duplicate for *_, is_near_duplicate in pairs
    ]


@pytest.mark.parametrize(("rate", "least_edits"), [(20, 3), (8, 1)])
def test_sparse_qgram_probes_find_all_near_duplicates(spark, rate, least_edits):
    rng = random.Random(rate)
    scheme = edit_distance.QGramScheme(rate, least_edits)
    texts = [
        generate_text(rng, 200)[: rng.randint(rate * least_edits + 4, rate * 24)]
        for _ in range(900)
    ]
    # Deliberately corrupt the lines with one edit in nearly every segment.
    pairs = []
    for text in texts:
        edits = (len(text) - len(text) // rate) // rate
        chars = list(text)
        width = edits * rate // (edits + 1)
        for segment in sorted(rng.sample(range(edits + 1), edits), reverse=True):
            pos = segment * width + 1
            with_insertion = chars[pos] + "é"
            chars[pos] = (
                with_insertion
                if len(text) % 2
                else rng.choice(["", "😀", with_insertion])
            )
        pairs.append(sorted((text, "".join(chars)), key=len))
    a, b = (
        spark.createDataFrame(
            [(n, line, len(line)) for n, line in enumerate(side)],
            "n int, line string, length int",
        )
        for side in zip(*pairs, strict=True)
    )
    indexed = scheme.indexed(a)
    probes = scheme.probes(b, rate * least_edits, rate * 24)
    length_diff = F.expr("b.length - a.length")
    shift = F.expr("b.start - a.start")
    candidates = indexed.alias("a").join(probes.alias("b"), ["n", "key"])
    candidates = candidates.filter(
        scheme.may_align(F.col("a.length"), F.col("a.start"), length_diff, shift)
    )
    assert candidates.select("n").distinct().count() == len(pairs)
    assert probes.count() < sum(map(len, texts)) / 3


def test_chunked_comparison_of_long_lines_preserves_exact_threshold(spark):
    rng = random.Random(7)
    # Deliberately corrupt the lines with random edits.
    texts = [
        generate_text(rng, 200, rng.choice(["ba", "ba ke li"]))[: 500 + n]
        for n in range(150)
    ]
    pairs = [
        (text, apply_random_edits(rng, text[rng.choice([0, 40]) :], rng.randint(0, 60)))
        for text in texts
    ]
    a = F.col("a")
    b = F.col("b")
    distance = F.levenshtein("a", "b")
    threshold_checks = (
        edit_distance.is_within_edit_distance(a, b, edits)
        for edits in (distance, distance - 1)
    )
    actual = (
        spark.createDataFrame(pairs, "a string, b string")
        .filter(a != b)
        .select(*threshold_checks)
    )
    assert set(actual.collect()) == {(True, False)}


def test_long_line_variants_are_connected_across_bands_with_few_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(long_lines, "MIN_BAND_CHARS", 3_000)
    rng = random.Random(8)
    base_lines = [generate_text(rng, 40)[:length] for length in (80, 121)]
    # Create variants by deliberately corrupting the base lines.
    texts = sorted(
        {
            apply_random_edits(rng, base_lines[n % 2], rng.choice([1, 2, 9]))
            for n in range(80)
        },
        key=len,
    )
    expected = [
        (n, k)
        for (n, a), (k, b) in combinations(enumerate(texts), 2)
        if len(b) - len(a) <= len(a) // 20 and levenshtein(a, b) <= len(a) // 20
    ]
    lines = spark.createDataFrame(enumerate(texts), "node long, line string")
    distinct_lines = lines.selectExpr("node", "length(line) AS length", "2 AS copies")
    scheme = edit_distance.QGramScheme(20, 3)
    actual = long_lines.find_long_line_edges(
        lines.union(lines), distinct_lines, scheme, tile_lines=10
    ).collect()
    nodes = range(len(texts))
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, expected)
    assert len(actual) < len(expected) / 2


def test_paired_variants_are_connected_with_at_most_two_edges_per_line(spark):
    line = generate_text(random.Random(9), 400)[:1_200]
    # Deliberately corrupt the line to create two variants per edit position.
    texts = [
        line[:pos] + char + line[pos + 1 :]
        for pos in range(9, 1_140, 19)
        for char in "é😀"
    ]
    lines = spark.createDataFrame(enumerate(texts), "node long, line string")
    distinct_lines = lines.selectExpr("node", "length(line) AS length", "1 AS copies")
    edges = long_lines.find_long_line_edges(
        lines, distinct_lines, edit_distance.QGramScheme(20, 3), 1_000
    ).collect()
    assert set(reference_connected_components(range(len(texts)), edges).values()) == {0}
    assert len(edges) <= 2 * len(texts)


@pytest.fixture
def compared(monkeypatch):
    """Record the long-line candidate pairs sent to verification, once per comparison."""
    pairs = []
    original_verified = long_lines._verified

    def spy_verified(candidates, *args):
        pairs.extend(candidates.select("a", "b").distinct().collect())
        return original_verified(candidates, *args)

    monkeypatch.setattr(long_lines, "_verified", spy_verified)
    return pairs


def collect_similar_pairs(spark, texts):
    lines = spark.createDataFrame(enumerate(texts), "node long, line string")
    distinct_lines = lines.selectExpr("node", "length(line) AS length", "1 AS copies")
    edges = long_lines.find_long_line_edges(
        lines, distinct_lines, edit_distance.QGramScheme(20, 3), 1_000
    )
    return sorted(map(sorted, edges.collect()))


def test_verification_skips_repeated_pairs_and_pairs_pruned_by_character_filter(
    spark, compared
):
    # Synthetic lines. Those with 2,000 characters have a threshold of 100 edits.
    texts = ["The " * 100 + char * 1_600 for char in "abc"]
    texts += [texts[0][:-100] + "é" * 100, texts[1][:-101] + "é" * 101]
    texts += ["x" * 50 + char * 50 for char in "yz"]
    assert collect_similar_pairs(spark, texts) == [[0, 3]]
    assert len(compared) == len(set(compared)) == 2


def test_repetitive_lines_match_once_per_qgram_without_false_negatives(spark):
    rng, scheme, rows = random.Random(11), edit_distance.QGramScheme(20, 3), []
    # Deliberately corrupt all but one of each line's 101 segments.
    for n in range(101):
        chars = list(line := ("".join(chr(0x4E00 + 5 * n + k) for k in range(5)) * 400))
        for segment in set(range(101)) - {n}:
            pos = 19 * segment + 9
            chars[pos] = rng.choice(["é", chars[pos] + "é"])
        rows += [(2 * n, line), (2 * n + 1, "".join(chars))]
    rows += [(202, "The " * 500), (203, "The " * 510)]
    lines = spark.createDataFrame(rows, "id long, line string")
    lines = lines.selectExpr("*", "length(line) AS length", "0 AS band")
    hot_keys = spark.createDataFrame([], "band int, key long, tiles long")
    bands = [long_lines._LengthBand(2_000, 2_100, sum(len(line) for _, line in rows))]
    candidates = sorted(
        long_lines._find_candidate_pairs(lines, hot_keys, scheme, bands, 0).collect()
    )
    assert [(row.a, row.b) for row in candidates] == [
        (n, n + 1) for n in range(0, len(rows), 2)
    ]
    assert max(row.shared for row in candidates) <= 5


def test_trimming_common_prefix_and_suffix_preserves_exact_threshold(spark):
    rng = random.Random(10)
    # Deliberately corrupt the lines. When one word repeats, the common prefix and suffix overlap.
    texts = ["".join(rng.choices("abé😀"[: n % 4 + 1], k=n % 70)) for n in range(400)]
    pairs = [(text, apply_random_edits(rng, text, rng.randint(0, 4))) for text in texts]
    pairs += [("The " * 200, "The " * n) for n in (0, 190, 200, 256)]
    a = F.col("a")
    b = F.col("b")
    distance = F.levenshtein("a", "b")
    actual = spark.createDataFrame(pairs, "a string, b string").select(
        edit_distance.is_within_edit_distance(a, b, distance),
        (a != b) & edit_distance.is_within_edit_distance(a, b, distance - 1),
    )
    assert set(actual.collect()) == {(True, False)}


def test_comparison_time_scales_with_edit_count_not_line_length(spark):
    line = generate_text(random.Random(12), 50_000)[:200_000]
    # Deliberately corrupt the line at 11 positions, including the first and last character.
    chars = list(line)
    for pos in [*range(0, len(line), len(line) // 10), -1]:
        chars[pos] = "😀"
    pair = spark.createDataFrame([(line, "".join(chars))], "a string, b string")
    threshold_checks = [
        edit_distance.is_within_edit_distance(pair.a, pair.b, F.lit(edits))
        for edits in (10, 11)
    ]
    assert len(line) == 200_000 and pair.count() == 1
    start_time = time.monotonic()
    assert pair.select(*threshold_checks).collect() == [(False, True)]
    assert time.monotonic() - start_time < 20


def test_threshold_is_exact_for_arbitrary_strings_including_invalid_utf8(spark):
    rng = random.Random(13)
    # Synthetic, deliberately corrupted lines, some containing invalid UTF-8 bytes.
    words = ["a", "ab ", "é😀", "The ", "\0"]
    texts = [
        "".join(w * rng.randint(0, 45) for w in rng.sample(words, n % 5))
        for n in range(600)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 12))) for text in texts
    ]
    pairs += [rng.sample(texts, 2) for _ in range(60)]
    pairs = [[text.encode() for text in rng.sample(pair, 2)] for pair in pairs]
    pairs += [(b"ab\x80cd", b"ab\x81cd"), (b"ab\x80cd", "ab\ufffdcd".encode())]
    a, b = (F.col(name).cast("string") for name in "ab")
    distance = F.levenshtein(a, b)
    threshold_checks = (
        edit_distance.is_within_edit_distance(a, b, distance + margin)
        for margin in (-1, 0, 3)
    )
    actual = spark.createDataFrame(pairs, "a binary, b binary").select(
        *threshold_checks
    )
    assert set(actual.collect()) == {(False, True, True)}


@pytest.mark.parametrize("length", [60, 79, 161, 400, 1_019])
def test_probes_cover_possible_segment_shifts_without_duplicates(spark, length):
    edits = length // 20
    width = edits * 20 // (edits + 1)
    expected = [
        start
        for start in range(0, length - 14, width - 14)
        if any(
            -min(n, edits - n) <= start - n * width <= width - 15 + n
            for n in range(edits + 1)
        )
    ]
    line = spark.range(1).select(
        F.lit("a" * length).alias("line"), F.lit(length).alias("length")
    )
    probes = (
        edit_distance.QGramScheme(20, 3).probes(line, length, length).select("start")
    )
    assert sorted(row.start for row in probes.collect()) == expected


def test_sample_output_has_no_duplicates_and_removed_lines_reference_retained_lines(
    spark, sample_dir
):
    texts = dict(fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir))
    result = queries.texts_without_repeated_lines(spark, sample_dir)
    rows = result.collect()
    retained_lines = [
        line.strip() for row in rows for line in row.text.split("\n") if line.strip()
    ]
    removed_to_retained = {
        (row.doc_id, entry.line_no): entry[1:] for row in rows for entry in row.removed
    }
    assert len(rows) == len(texts) and len(retained_lines) == len(set(retained_lines))
    assert removed_to_retained and not removed_to_retained.keys() & set(
        removed_to_retained.values()
    )
    assert all(row.text == texts[row.doc_id] for row in rows if not row.n_removed)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows(spark):
    actual = line_dedup.deduplicate_lines(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (doc_id, text if text and doc_id != 7 else "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)


def test_empty_input(spark):
    assert line_dedup.deduplicate_lines(documents(spark, [])).collect() == []
