"""Tests that sequence packing preserves all tokens, fills windows and groups related documents."""

import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from math import log
from statistics import mean
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cointrail.llm import bm25, packing, queries, retrieval, vocabularies
from cointrail.llm.packing import (
    assemble_sequences,
    fill_windows,
    pack_related_documents,
)
from cointrail.llm.vocabularies import TextEncoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_row_counts,
    documents,
    generate_text,
)
from tests.support.shuffles import measure_shuffle_bytes

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.read(vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def sequence_lengths(pieces: list) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


@settings(deadline=None, database=None)
@given(st.lists(st.text("aSs'.,1 \n\x0b\x1f́İé<|") | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = TextEncoder.read(vocabulary_path("byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_str(encoder.definition)
    texts = EDGE_CASE_TEXTS[1:7]
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_index_scores_match_bm25_formula():
    texts = [generate_text(seed, 5 + seed) for seed in range(60)] + [""]
    term_counts = [Counter(text.split()) for text in texts]
    term_buckets = (
        bm25.Postings.of(*bm25.hash_terms(pa.array(texts))).terms
        % bm25.NUM_TERM_BUCKETS
    )
    corpus_stats = bm25.CorpusStatistics(
        100, 30.0, np.bincount(term_buckets, minlength=bm25.NUM_TERM_BUCKETS)
    )

    def score_term(term: str, counts: Counter) -> float:
        doc_freq = sum(term in doc_terms for doc_terms in term_counts)
        idf = log(1 + (100 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / 30))
        )

    expected = [
        sum(score_term(term, counts) for term in term_counts[40])
        for counts in term_counts
    ]
    assert bm25.InvertedIndex(pa.array(texts), corpus_stats).scores(
        40
    ) == pytest.approx(expected, rel=1e-5)


def test_top_unused_neighbours_fill_window_and_overflow_seeds_next_window():
    scores = {0: [9, 1, 5, 7, 0], 2: [9, 1, 9, 9, 2], 1: [0] * 5}
    pieces = fill_windows(
        [4, 9, 5, 3, 2], lambda seed: np.array(scores[seed]), window=10
    )
    assert list(pieces) == [
        (0, 0, 4),
        (3, 0, 3),
        (2, 0, 3),
        (2, 3, 2),
        (4, 0, 2),
        (1, 0, 6),
        (1, 6, 3),
    ]


def test_preserves_all_tokens_of_edge_case_rows(
    odd_documents, no_documents, encoder, plain_ids
):
    packed_df = pack_related_documents(
        odd_documents, encoder, EOS_TOKEN_ID, window=512, shard_bytes=3_000
    )
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded_docs = [
        (doc_id, [*plain_ids(text), EOS_TOKEN_ID]) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    assembled_lengths = {
        row.sequence_id: len(row.ids) // 4
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        assembled_lengths == sequence_lengths(pieces)
        and max(assembled_lengths.values()) == 512
    )
    assert pack_related_documents(no_documents, encoder, EOS_TOKEN_ID).collect() == []


def test_sequences_are_grouped_by_topic_regardless_of_partitioning(spark, encoder):
    topics = list(SYLLABLES)
    docs = documents(
        spark,
        [(seed, generate_text(seed, 20, topics[seed % 3])) for seed in range(300)],
    )
    pieces = pack_related_documents(docs, encoder, EOS_TOKEN_ID, window=256).collect()
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert mean(len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()) > 0.9
    repartitioned_pieces = pack_related_documents(
        docs.repartition(3), encoder, EOS_TOKEN_ID, window=256
    ).collect()
    assert sorted(repartitioned_pieces) == sorted(pieces)


def test_sharded_search_scores_match_unsharded_index():
    texts = pa.array([generate_text(seed, 5 + seed) for seed in range(90)] + [""])
    terms, offsets = bm25.distinct_terms(texts)
    corpus_stats = bm25.CorpusStatistics(
        91,
        50.0,
        np.bincount(terms % bm25.NUM_TERM_BUCKETS, minlength=bm25.NUM_TERM_BUCKETS),
    )
    query_batch = bm25.Queries.of(terms, offsets)
    full_index = bm25.InvertedIndex(texts, corpus_stats)
    shards = (
        bm25.InvertedIndex(shard_texts, corpus_stats)
        for shard_texts in (texts[:40], texts[40:90], texts[90:])
    )
    actual = np.hstack([list(shard.search(query_batch)) for shard in shards])
    assert np.array_equal(actual, [full_index.scores(query) for query in range(91)])


def test_finds_best_neighbour_across_shards(spark, encoder, plain_ids):
    texts = [
        f"{generate_text(seed % 16, 12)} {generate_text(100 + seed, 24)}"
        for seed in range(32)
    ]
    max_tokens = max(len(plain_ids(text)) for text in texts)
    texts = [text + " ." * (max_tokens - len(plain_ids(text))) for text in texts]
    docs = documents(spark, enumerate(texts))
    doc_ids_by_sequence = defaultdict(list)
    packed_df = pack_related_documents(
        docs, encoder, EOS_TOKEN_ID, 2 * (max_tokens + 1), shard_bytes=6_000
    )
    for piece in sorted(packed_df.collect()):
        doc_ids_by_sequence[piece.sequence_id].append(piece.doc_id)
    assert sorted(doc_ids_by_sequence.values()) == [
        [seed, seed + 16] for seed in range(16)
    ]


def test_seed_is_requeried_when_its_neighbour_list_is_exhausted(
    spark, encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(packing, "HITS_PER_PASS", 1)
    docs = documents(spark, enumerate(["the"] * 16))
    doc_ids_by_sequence = defaultdict(list)
    window = 4 * (len(plain_ids("the")) + 1)
    for piece in sorted(
        pack_related_documents(docs, encoder, EOS_TOKEN_ID, window, 2_500).collect()
    ):
        doc_ids_by_sequence[piece.sequence_id].append(piece.doc_id)
    assert sorted(doc_ids_by_sequence.values()) == np.arange(16).reshape(4, 4).tolist()


def test_packs_single_document_larger_than_shard(spark, encoder, plain_ids):
    docs = documents(spark, [(0, generate_text(0, 300))])
    pieces = sorted(
        pack_related_documents(
            docs, encoder, EOS_TOKEN_ID, 97, shard_bytes=500
        ).collect()
    )
    ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert ids.tolist() == [*plain_ids(generate_text(0, 300)), EOS_TOKEN_ID]


def test_duplicate_documents_do_not_skew_shards(spark, encoder):
    docs = documents(spark, [(doc_id, generate_text(0)) for doc_id in range(600)])
    pieces = pack_related_documents(
        docs, encoder, EOS_TOKEN_ID, shard_bytes=40_000
    ).collect()
    docs_per_shard = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert docs_per_shard.total() == 600 and max(docs_per_shard.values()) < 100


def test_packed_pieces_cover_all_sample_documents(spark, sample_dir, plain_ids):
    docs = collect_row_counts(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    tokens = {
        doc_id: np.array([*plain_ids(text), EOS_TOKEN_ID], "<u4")
        for doc_id, text in docs
    }
    pieces = sorted(queries.packed_pieces(spark, sample_dir).collect())
    doc_offsets = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start :][: piece.length]
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert sum(length != 4096 for length in sequence_lengths(pieces).values()) <= 1


def test_storing_encoded_texts_shuffles_once(spark, encoder):
    docs = documents(spark, [(seed, generate_text(seed, 600)) for seed in range(200)])
    texts_df = docs.selectExpr(
        "named_struct('id', doc_id, 'variant', 0L) AS key", "text"
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, texts_df.repartition("key").collect
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: packing._encode_texts(texts_df, encoder, EOS_TOKEN_ID)
        )
        < 1.5 * single_shuffle_bytes
    )


def test_neighbour_lists_are_not_collected_to_driver(spark, encoder, monkeypatch):
    docs = documents(spark, [(seed, generate_text(seed, 30)) for seed in range(12)])
    collected_columns = set()

    def make_spy(action):
        return lambda df: collected_columns.update(df.columns) or action(df)

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(type(docs), name, make_spy(getattr(type(docs), name)))
    pack_related_documents(docs, encoder, EOS_TOKEN_ID, window=128, shard_bytes=4_500)
    assert "is_rest" in collected_columns and "hits" not in collected_columns


def test_search_uses_stored_bags_of_words_without_retokenizing(monkeypatch):
    texts = pa.array(
        [generate_text(seed % 70, 5 + seed % 70) for seed in range(200)] + [""]
    )
    terms, offsets = bm25.distinct_terms(texts)
    corpus_stats = bm25.CorpusStatistics(
        201,
        40.0,
        np.bincount(terms % bm25.NUM_TERM_BUCKETS, minlength=bm25.NUM_TERM_BUCKETS),
    )
    full_index = bm25.InvertedIndex(texts, corpus_stats)
    nodes = np.arange(201)[::-1].copy()
    batch = pa.record_batch(
        {"node": nodes, "unused": nodes, "bag": bm25.to_bags_of_words(texts)}
    )
    monkeypatch.delattr(bm25, "split_words")
    fake_broadcasts = (
        SimpleNamespace(value=value)
        for value in (bm25.Queries.of(terms, offsets), corpus_stats)
    )
    neighbour_lists = pa.Table.from_batches(
        retrieval._search(*fake_broadcasts, 7, 9_000, [batch])
    )
    for query, hits in enumerate(retrieval.group_hits_by_query(neighbour_lists, 201)):
        expected = sorted(zip(-full_index.scores(query), nodes))[:7]
        assert sorted(zip(-hits["score"], hits["node"])) == expected


def test_each_pass_releases_previous_broadcasts_and_collects_one_seed_list(
    spark, encoder, monkeypatch
):
    docs = documents(spark, [(seed, generate_text(seed, 30)) for seed in range(12)])
    events = []
    original_collect = type(docs).collect

    def collect_spy(df):
        if "is_rest" in df.columns:
            events.append(df._jdf.queryExecution().sparkPlan().nodeName())
        return original_collect(df)

    monkeypatch.setattr(type(docs), "collect", collect_spy)
    monkeypatch.setattr(
        packing, "release_broadcasts", lambda _: events.append("release"), False
    )
    pack_related_documents(docs, encoder, EOS_TOKEN_ID, window=128, shard_bytes=4_500)
    assert events and events == ["release", "Coalesce"] * (len(events) // 2)


def measure_retained_memory(encoder: TextEncoder, texts: list[str]) -> int:
    fresh_encoder = TextEncoder(encoder.definition)
    fresh_encoder.encode(pa.array(["first"]))
    tracemalloc.start()
    try:
        for text in texts:
            fresh_encoder.encode(pa.array([text]))
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()


def test_word_cache_has_low_memory_overhead_per_entry(encoder):
    texts = [
        " ".join(f"w{doc_id}{pos:03}" for pos in range(1_000)) for doc_id in range(20)
    ]
    assert measure_retained_memory(encoder, texts) < 60 * 20_000


def test_word_cache_memory_is_bounded_for_long_words(encoder, monkeypatch):
    monkeypatch.setattr(vocabularies, "MAX_REMEMBERED_BYTES", 50_000, raising=False)
    monkeypatch.setattr(vocabularies, "_WORD_SLOTS", 1_024, raising=False)
    texts = [generate_text(seed, 200).replace(" ", "") for seed in range(300)]
    assert measure_retained_memory(encoder, texts) < 200_000


def test_cache_collisions_and_evictions_do_not_change_token_ids(
    encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(vocabularies, "MAX_REMEMBERED_WORDS", 150)
    monkeypatch.setattr(vocabularies, "_WORD_SLOTS", 16, raising=False)
    fresh_encoder = TextEncoder(encoder.definition)
    for text in ["", *(generate_text(seed % 4) for seed in range(12)), " "]:
        assert encode_texts(fresh_encoder, [text]) == [plain_ids(text)]


def test_search_input_avoids_shuffled_hash_join(spark, encoder, monkeypatch):
    docs = documents(spark, [(seed, generate_text(seed, 30)) for seed in range(12)])
    plans = []

    def best_neighbours_spy(texts_df, *args):
        plans.append(texts_df._jdf.queryExecution().sparkPlan().toString())
        return retrieval.best_neighbours(texts_df, *args)

    monkeypatch.setattr(packing, "best_neighbours", best_neighbours_spy)
    pack_related_documents(docs, encoder, EOS_TOKEN_ID, window=128, shard_bytes=2_500)
    assert len(plans) > 1 and not any("ShuffledHashJoin" in plan for plan in plans)


def test_unused_tokens_are_summed_once_regardless_of_pass_count(
    spark, encoder, monkeypatch
):
    docs = documents(spark, [(seed, generate_text(seed, 30)) for seed in range(12)])
    collect_counts = Counter()
    original_collect = type(docs).collect

    def collect_spy(df):
        collect_counts.update(df.columns)
        return original_collect(df)

    monkeypatch.setattr(type(docs), "collect", collect_spy)
    pack_related_documents(docs, encoder, EOS_TOKEN_ID, window=128, shard_bytes=2_500)
    assert collect_counts["is_rest"] > 1 and collect_counts["sum(unused)"] == 1


@pytest.mark.parametrize("count", [0, 1_000, 2**22, 2**22 + 1])
def test_term_sort_is_stable_for_any_shard_size(count):
    terms = np.random.default_rng(0).choice([0, 7, 2**41, 2**42 - 1], count)
    sorted_terms, sort_indices = bm25._sort_with_indices(terms)
    assert np.array_equal(sort_indices, np.argsort(terms, kind="stable"))
    assert np.array_equal(sorted_terms, terms[sort_indices])


def test_joined_row_count_does_not_grow_with_pass_count(spark, encoder, monkeypatch):
    monkeypatch.setattr(packing, "SEEDS_PER_PASS", 1)
    docs = documents(spark, [(seed, generate_text(seed, 8)) for seed in range(48)])
    joined_row_counts = []
    original_join = type(docs).join

    def join_spy(df, *args):
        joined_df = original_join(df, *args)
        joined_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(docs), "join", join_spy)
    pieces = pack_related_documents(
        docs, encoder, EOS_TOKEN_ID, window=128, shard_bytes=1_000
    ).collect()
    assert len(sequence_lengths(pieces)) > 5 and sum(joined_row_counts) < 6 * 48
