"""Tests that sequence packing is lossless and its neighbour search matches plain BM25."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesloom.llm import packing, queries
from salesloom.llm.bm25 import K1, B, Bm25Index, normalize_terms
from salesloom.llm.documents import with_storage_position
from salesloom.llm.neighbours import CorpusIndex
from salesloom.llm.packing import PackingSettings
from salesloom.llm.tokenizing import TextEncoder, read_vocabulary
from salesloom.llm.words import Words
from salesloom.scratch import ScratchWorkspace
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, fetch_sql_rows


@pytest.fixture(scope="module")
def packed_ids():
    tokenizer = Tokenizer.from_str(read_vocabulary())

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 1], "<u4").tobytes()

    return encode


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    vocabulary = read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{request.param}")
    return TextEncoder(vocabulary), Tokenizer.from_str(vocabulary)


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by `key_col` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        ends = list(accumulate(piece.length for piece in group))
        assert [piece[offset_col] for piece in group] == [0, *ends[:-1]]
    return groups


def stored_bytes(uri):
    return sum(file.stat().st_size for file in Path(urlsplit(uri).path).glob("*"))


def test_every_sample_token_is_in_exactly_one_piece(spark, sample_dir, packed_ids):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents", sample_dir
    ):
        ids = packed_ids(text)
        doc_pieces = by_document.pop(doc_id)
        for piece in doc_pieces:
            assert (
                piece.doc_tokens
                == len(ids) // 4
                == doc_pieces[-1].start + doc_pieces[-1].length
            )
            assert piece.ids_crc32 == zlib.crc32(
                ids[4 * piece.start :][: 4 * piece.length]
            )
    assert not by_document

    windows = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    sizes = sorted(sum(piece.length for piece in window) for window in windows)
    assert set(sizes[1:]) == {2048}


def test_edge_case_rows_round_trip_across_shards(spark, packed_ids):
    rows = [*EDGE_CASE_ROWS, *((n, "one hot text " * 9) for n in range(100, 400))]
    packed_df = packing.pack(
        documents(spark, rows), settings=PackingSettings(64, shard_bytes=20_000)
    )
    pieces = packed_df.collect()
    windows = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, window=64).collect()
    }

    restored, expected = Counter(), Counter()
    for piece in pieces:
        ids = np.frombuffer(windows[piece.sequence_id].token_ids, "<u4")[piece.offset :]
        restored.update(
            (piece.doc_id, *pair)
            for pair in enumerate(ids[: piece.length], piece.start)
        )
    for doc_id, text in rows:
        expected.update(
            (doc_id, *pair)
            for pair in enumerate(np.frombuffer(packed_ids(text), "<u4"))
        )
    assert restored == expected
    for window in windows.values():
        padded_length = window.length if window.length.bit_count() == 1 else 64
        assert window.token_ids[4 * window.length :] == bytes(
            4 * (padded_length - window.length)
        )
    assert (
        len(
            {
                piece.sequence_id >> 32
                for piece in pieces
                if piece.doc_id in range(100, 400)
            }
        )
        > 3
    )


def test_windows_group_documents_by_topic(spark):
    rng = random.Random(1)
    topics = ["ba ke li", "mo nu ra", "se ti vo", "wu xa yi", "zo pe du"]
    rows = [(n, generate_text(rng, 12, topics[n % 5])) for n in range(400)]
    pieces = packing.pack(
        documents(spark, rows), settings=PackingSettings(window=128)
    ).collect()
    windows = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    is_single_topic = [
        len({piece.doc_id % 5 for piece in window}) == 1 for window in windows
    ]
    assert sum(is_single_topic) > 0.85 * len(is_single_topic)


def test_best_neighbours_across_blocks_match_single_index(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.randint(20, 90)).replace(".", "") for _ in range(300)
    ]
    nodes_df = documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "node")
    with ScratchWorkspace(spark) as workspace:
        neighbours = dict(
            CorpusIndex(nodes_df, 20_000, workspace).best_neighbours().collect()
        )
    reference_index = Bm25Index(Words.of(pa.array(texts)))
    for seed in range(len(texts)):
        scores = reference_index.scores(seed)
        scores[seed] = 0
        assert scores[neighbours[seed]] == pytest.approx(scores.max())


def test_search_does_not_duplicate_index_and_breaks_ties_by_lowest_node_id(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 150).replace(".", "") for _ in range(1_200)]
    texts += [" ".join(f"rare{n}" for n in range(40))] * 70
    nodes_df = documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "node")
    with ScratchWorkspace(spark) as workspace:
        index = CorpusIndex(nodes_df, 200_000, workspace)
        index_bytes = stored_bytes(index._folder)
        neighbours = dict(index.best_neighbours().collect())
        assert stored_bytes(index._folder) < 1.2 * index_bytes
    assert [neighbours[n] for n in range(1_200, 1_270)] == [1_201, *[1_200] * 69]
    reference_index = Bm25Index(Words.of(pa.array(texts)))
    for seed in range(1_200):
        scores = reference_index.scores(seed)
        scores[seed] = 0
        assert scores[neighbours[seed]] == pytest.approx(scores.max())


def test_blocks_split_by_language_still_find_cross_language_neighbours(spark):
    rng = random.Random(5)
    languages = [("the", "ba ke li mo"), ("der", "se ti vo wu")]
    texts = [
        f"{word} " * 30 + generate_text(rng, 40, syllables)
        for word, syllables in languages * 300
    ]
    quote = " ".join(f"rare{n}" for n in range(30))
    texts += [f"the the {quote}", f"der der {quote}"]
    nodes_df = (
        documents(spark, enumerate(texts))
        .withColumnRenamed("doc_id", "node")
        .coalesce(1)
    )
    with ScratchWorkspace(spark) as workspace:
        index = CorpusIndex(nodes_df, 6_000, workspace)
        block_terms = [set(block.terms) for block in index._blocks.collect()]
        neighbours = dict(index.best_neighbours().collect())
    article_hashes = set(
        Words.of(pa.array(["the der"])).hashes().view(np.int64).tolist()
    )
    assert (
        len(block_terms) > 8
        and sum(article_hashes <= terms for terms in block_terms) <= 1
    )
    assert (neighbours[600], neighbours[601]) == (601, 600)
    reference_index = Bm25Index(normalize_terms(Words.of(pa.array(texts))))
    for seed in range(len(texts)):
        scores = reference_index.scores(seed)
        scores[seed] = 0
        assert scores[neighbours[seed]] == pytest.approx(scores.max())


def test_index_and_shuffle_files_are_deleted_before_text_shuffle(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    snapshots = []
    shared_terms = CorpusIndex.shared_terms

    def spy_shared_terms(index, terms):
        snapshots.append(
            (stored_bytes(index._folder), list_shuffle_files() - initial_files)
        )
        return shared_terms(index, terms)

    monkeypatch.setattr(CorpusIndex, "shared_terms", spy_shared_terms)
    packing.pack(
        documents(spark, [(n, generate_text(random.Random(n), 30)) for n in range(20)])
    )
    assert not snapshots[0][1] and snapshots[-1][0] == 0


def test_distant_similar_documents_share_a_shard_and_sequences_follow_seed_order(
    spark, tmp_path
):
    rows = [
        (n, " ".join(f"own{n}x{k} twin{n % 100}x{k}" for k in range(6)))
        for n in range(200)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/sorted")
    stored_df = spark.read.parquet(f"{tmp_path}/sorted")
    packed_df = packing.pack(
        stored_df, settings=PackingSettings(256, shard_bytes=4_000)
    )
    shard_by_doc = {
        piece.doc_id: piece.sequence_id >> 32 for piece in packed_df.collect()
    }
    assert len(set(shard_by_doc.values())) > 4
    assert sum(shard_by_doc[n] == shard_by_doc[n + 100] for n in range(100)) >= 90

    windows = group_contiguous_pieces(
        packing.renumber_by_seed_order(packed_df, stored_df).collect(),
        "sequence_id",
        "offset",
    )
    seeds = [windows[sequence_id][0].doc_id for sequence_id in range(len(windows))]
    assert seeds == sorted(seeds)
    assert {
        piece.doc_id for window in windows.values() for piece in window
    } == shard_by_doc.keys()


def test_keep_order_follows_storage_order(spark, tmp_path):
    rows = [(n, generate_text(random.Random(n), 60)[:99]) for n in range(600)]
    documents(spark, rows[::-1], parts=12).write.parquet(f"{tmp_path}/sorted")
    stored_df = spark.read.parquet(f"{tmp_path}/sorted")
    small_shard_settings = PackingSettings(shard_bytes=8_000)
    pieces = packing.pack(
        stored_df, settings=small_shard_settings, keep_order=True
    ).collect()
    assert {(piece.doc_id, piece.sequence_id >> 32) for piece in pieces} == {
        (n, (599 - n) // 80) for n in range(600)
    }
    in_memory_pieces_df = packing.pack(
        documents(spark, EDGE_CASE_ROWS), keep_order=True
    )
    assert in_memory_pieces_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)


def test_storage_position_sorts_part_files_numerically(spark, tmp_path):
    part_numbers = [99_998, 99_999, 100_000]
    for n in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [n], "text": ["a"]}), tmp_path / f"part-{n}.parquet"
        )
    rows = (
        with_storage_position(spark.read.parquet(str(tmp_path)))
        .orderBy("position")
        .collect()
    )
    assert [row.doc_id for row in rows] == part_numbers


def test_empty_input(spark):
    assert packing.pack(documents(spark, [])).collect() == []


def test_scores_match_reference_bm25():
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(0, 40)) for _ in range(30)]
    bags = [Counter(text.split()) for text in texts]
    avg_doc_length = sum(bag.total() for bag in bags) / len(bags)

    def score_term(term, bag):
        doc_freq = sum(term in other for other in bags)
        idf = math.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * bag.total() / avg_doc_length)
        return idf * bag[term] * (K1 + 1) / (bag[term] + length_norm)

    scores = Bm25Index(Words.of(pa.array(texts))).scores(0)
    assert scores[1:] == pytest.approx(
        [sum(score_term(t, bag) for t in bags[0]) for bag in bags[1:]]
    )


def test_all_terms_of_long_query_contribute_to_score():
    repeated_terms, other_terms = (
        " ".join(f"{prefix}{n}" for n in range(99)) for prefix in "ab"
    )
    texts = [
        f"{repeated_terms} {repeated_terms} {other_terms} last",
        repeated_terms,
        f"{other_terms} last",
    ]
    scores = Bm25Index(Words.of(pa.array(texts))).scores(0)
    assert scores[2] > scores[1]


EDGE_CASE_FRAGMENTS = [
    *"aAbJsΣ'.,!1 \t\n\x1f\x85 ̌é",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(texts), Words.of(pa.array(texts)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
