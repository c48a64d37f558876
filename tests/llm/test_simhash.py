"""Tests for SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from salesloom.llm import queries, simhash
from salesloom.llm.components import connected_components
from salesloom.llm.gray_index import find_near_duplicate_edges
from salesloom.operators import lookups
from salesloom.scratch import ScratchWorkspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    reference_connected_components,
    fetch_sql_rows,
)


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = (
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    )
    return int("0" + "".join(bits), 2)


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_brute_force(spark, sample_dir):
    rows = fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    expected = [
        (n, f"{bits:016x}", component_ids[n], component_ids[n] == n)
        for n, bits in fingerprints.items()
    ]
    assert sorted(queries.near_copies(spark, sample_dir).collect()) == sorted(expected)


def test_sliding_window_texts_match_brute_force_components(spark):
    words = generate_text(random.Random(1), 900).split()
    rows = [(shift, " ".join(words[shift : shift + 600])) for shift in range(0, 300, 3)]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    actual = simhash.find_near_duplicates(documents(spark, rows))[
        "doc_id", "component_id"
    ].collect()
    assert dict(actual) == reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    assert 1 < len(set(dict(actual).values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 3), (3, 10_000), (6, 50), (0, 50)]
)
def test_index_preserves_connectivity_across_pages(spark, distance, page_size):
    rng, values = random.Random(distance), {0, -1, -(2**63), 2**63 - 1}
    # One dense cluster, many small clusters, and unrelated values that share their leading bits.
    for size in [250] + [2] * 150:
        centre = rng.getrandbits(64) - 2**63
        bit_flips = (
            rng.sample(range(64), rng.randint(0, distance + 1)) for _ in range(size)
        )
        values |= {
            (centre + 2**63 ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in bit_flips
        }
    values |= {rng.getrandbits(14) for _ in range(150)}

    with ScratchWorkspace(spark) as workspace:
        fingerprints_df = spark.createDataFrame(list(zip(values)), "bits long")
        edges = find_near_duplicate_edges(
            fingerprints_df, distance, workspace, page_size
        ).collect()
    expected = brute_force_near_pairs({value: value for value in values}, distance)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_connected_components_on_chain_and_star_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(n, 100) for n in range(100, 900)]
        + [(-1, -2)] * 2
    )
    with ScratchWorkspace(spark) as workspace:
        edges_df = spark.createDataFrame([*edges, (-5, -5)], "a long, b long")
        labels = dict(connected_components(edges_df, workspace).collect())
    assert len(labels) == 843
    assert reference_connected_components(
        labels, labels.items()
    ) == reference_connected_components(labels, edges)


def test_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    actual = simhash.find_near_duplicates(docs).collect()
    canonical_ids = {2: 1, 3: 1, 7: 6}
    assert sort_rows(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == (
        sort_rows(
            (doc_id, fingerprint(text), canonical_ids.get(doc_id, doc_id))
            for doc_id, text in EDGE_CASE_ROWS
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in canonical_ids}
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
