"""Tests for near-duplicate detection against brute-force pairwise alignment."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cointrail.llm import arrays, near_dedup
from cointrail.llm.alignment import are_similar
from cointrail.llm.near_dedup import find_near_duplicate_groups
from cointrail.llm.order_minhash import OrderMinHash
from cointrail.llm.words import split_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    reference_components,
    documents,
    generate_text,
    with_conflicting_columns,
)


def is_similar(a: list, b: list, similarity: float = 0.8) -> bool:
    row = list(range(len(b) + 1))
    for i, symbol_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, symbol_b in enumerate(b):
            row.append(
                min(
                    prev_row[j] + (symbol_a != symbol_b),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1] <= (1 - similarity) * max(len(a), len(b)) + 1e-9


def compute_sketches(texts: list[str], sketch: OrderMinHash) -> np.ndarray:
    words = split_words(pa.array(texts))
    return sketch.of(words.hashes(), words.offsets)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [str(rng.random())] * rng.randint(0, 1)
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), min_size=2, max_size=8),
    st.sampled_from([0, 0.3, 0.6, 0.8, 1]),
)
def test_banded_alignment_matches_full_edit_distance(sequences, similarity):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.uint32
    )
    a, b = np.indices([len(sequences)] * 2).reshape(2, -1)
    actual = are_similar(
        symbols, arrays.lengths_to_offsets(list(map(len, sequences))), a, b, similarity
    )
    assert actual.tolist() == [
        is_similar(sequences[i], sequences[j], similarity) for i, j in zip(a, b)
    ]


@pytest.mark.parametrize("length", [600, 6_000])
def test_similarity_threshold_is_exact_for_long_sequences(length):
    original = np.arange(length, dtype=np.uint32)
    max_edits = length // 5
    variants = [original, original[max_edits:], original[max_edits + 1 :]]
    variants += [
        np.roll(original, max_edits // 2),
        np.roll(original, max_edits // 2 + 1),
    ]
    offsets = arrays.lengths_to_offsets(list(map(len, variants)))
    actual = are_similar(
        np.concatenate(variants), offsets, np.zeros(5, int), np.arange(5), 0.8
    )
    assert actual.tolist() == [True, True, False, True, False]


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [generate_text(seed, 100) for seed in range(10)]
    text = " ".join(blocks)
    variants = [
        apply_random_edits(text, 5, random.Random(0)),
        " ".join(reversed(blocks)),
        f"{text} {text} {text}",
    ]
    sketches = compute_sketches([text, *variants], OrderMinHash(sketches=400))
    edited, reordered, repeated = (sketches[1:] == sketches[0]).mean(axis=1)
    assert edited > 0.8 and reordered < 0.05 and repeated < 0.1


@pytest.mark.parametrize("length", [5, 20, 400])
@pytest.mark.parametrize(
    ("percent", "evenly", "recall"),
    [(10, False, 0.999), (15, False, 0.99), (20, False, 0.97), (20, True, 0.8)],
)
def test_sketch_recall_for_copies_with_scattered_edits(length, percent, evenly, recall):
    rng = random.Random(3)
    num_edits = length * percent // 100
    originals = [generate_text(seed, length) for seed in range(400)]
    copies = []
    for words in map(str.split, originals):
        for pos in (
            range(2, length, 5) if evenly else rng.sample(range(length), num_edits)
        ):
            words[pos] = str(rng.random())
        copies.append(" ".join(words))
    original_sketches, copy_sketches = (
        compute_sketches(texts, OrderMinHash()) for texts in (originals, copies)
    )
    assert (original_sketches == copy_sketches).any(axis=1).mean() >= recall


def test_groups_match_brute_force_alignment_of_candidate_pairs(any_spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 8)
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(0, 30), rng.randint(1, 9), rng)
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(1, 20)} {generate_text(100 + seed, rng.randint(3, 12))}"
        for seed in range(40)
    ]
    texts += [generate_text(2, 30)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    sketch = OrderMinHash(minima=1, sketches=3)
    sketches = compute_sketches(texts, sketch)
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (sketches[a] == sketches[b]).any()
        and is_similar(texts[a].split(), texts[b].split())
    ]
    components = reference_components(range(len(texts)), edges)
    assert 15 < len(set(components.values())) < 60
    groups = find_near_duplicate_groups(
        documents(any_spark, enumerate(texts)), sketch=sketch
    )
    assert collect_row_counts(groups, "*") == Counter(
        (a, root, a == root) for a, root in components.items()
    )


def test_finds_injected_duplicates_among_edge_case_rows(spark):
    rng = random.Random(2)
    originals = [(seed, generate_text(seed, 40 + 20 * seed)) for seed in range(40)]
    copies = [
        (100 + key, apply_random_edits(text, 1 + key // 2, rng).upper())
        for key, text in originals
    ]
    truncated = [(200 + key, text[: len(text) // 2]) for key, text in originals]
    long_copy = (3000, apply_random_edits(generate_text(-1, 30_000), 600, rng))
    rows = [*originals, *copies, *truncated, long_copy, *EDGE_CASE_ROWS]
    actual = collect_row_counts(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        "*",
    )

    duplicates = [(100 + key, key) for key, _ in originals] + [
        (3000, 1009),
        (2**62, -7),
    ]
    duplicates += [(2000, 2000)] * 2 + [
        (blank_id, None) for blank_id in (1000, 1001, 1002)
    ]
    retained_ids = Counter(row[0] for row in rows) - Counter(
        doc_id for doc_id, _ in duplicates
    )
    expected = [(*pair, False) for pair in duplicates] + [
        (key, key, True) for key in retained_ids.elements()
    ]
    assert actual == Counter(expected)


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []


@pytest.mark.parametrize("short_words", [30, 500])
def test_shared_passage_does_not_cause_candidate_pair_explosion(
    spark, monkeypatch, short_words
):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 8)
    monkeypatch.setattr(near_dedup, "_SHORT_TEXT_WORDS", short_words, raising=False)
    original_tiles = near_dedup.tiles
    tiled_row_counts = []

    def tiles_spy(members_df, block_rows: int):
        tiled_df = original_tiles(members_df, block_rows)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(near_dedup, "tiles", tiles_spy)
    unique_suffixes = (
        " ".join(f"w{doc_id}x{pos}" for pos in range(10)) for doc_id in range(200)
    )
    texts = [f"{generate_text(0, 20)} {suffix}" for suffix in unique_suffixes]
    texts += [f"{text} and more" for text in texts[:3]]
    groups = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_row_counts(groups, "*") == Counter(
        (key, key % 200, key < 200) for key in range(203)
    )
    assert sum(tiled_row_counts) < 5 * len(texts)


def test_texts_sharing_long_passage_are_not_replicated_per_sketch(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    original_tiles = near_dedup.tiles
    tiled_row_counts = []

    def tiles_spy(members_df, block_rows: int):
        tiled_df = original_tiles(members_df, block_rows)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(near_dedup, "tiles", tiles_spy)
    # Synthetic data: the suffixes differ only in word order, so no single word distinguishes them.
    rng = random.Random(4)
    suffix_words = [f"w{pos}" for pos in range(140)]
    texts = [
        f"{generate_text(0, 460)} {' '.join(rng.sample(suffix_words, 140))}"
        for _ in range(80)
    ]
    texts += [f"{text} and more" for text in texts[:20]]
    groups = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_row_counts(groups, "*") == Counter(
        (key, key % 80, key < 80) for key in range(100)
    )
    assert sum(tiled_row_counts) < 50 * len(texts)


@pytest.mark.parametrize(
    ("own_words", "met"), [(100, [0, 400]), (10, range(0, 401, 4))]
)
def test_prefix_filter_does_not_explode_near_duplicates_by_word(
    spark, monkeypatch, own_words, met
):
    # Synthetic data: four clusters of 100 texts, each text with its cluster's 300 shared words and
    # some unique ones, plus a copy of the first text in a singleton cluster.
    def make_word_ids(node: int) -> bytes:
        shared = node % 4 * 300 + np.arange(300)
        unique = 1_200 + node * 100 + np.arange(own_words)
        return np.append(shared, unique).astype(np.uint32).tobytes()

    rows = [(0, node, node % 4, make_word_ids(node)) for node in range(400)] + [
        (0, 400, 4, make_word_ids(0))
    ]
    texts_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, cluster bigint, words binary"
    )
    original_map_in_arrow = type(texts_df).mapInArrow
    output_row_counts = []

    def map_in_arrow_spy(df, *args):
        mapped_df = original_map_in_arrow(df, *args)
        output_row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(texts_df), "mapInArrow", map_in_arrow_spy)
    filtered_df = near_dedup._apply_prefix_filter(
        texts_df.drop("words"), texts_df.select("node", "words"), 0.8
    )
    assert set(collect_row_counts(filtered_df, "node")) == {(node,) for node in met}
    assert sum(output_row_counts) < 10 * len(rows)


def test_text_is_aligned_with_at_most_two_pivots_regardless_of_group_size(
    spark, monkeypatch
):
    original_map_batches = near_dedup.map_batches
    alignment_counts = []

    def map_batches_spy(df, *args):
        if "pivot_words" in df.columns:
            alignment_counts.append(df.count())
        return original_map_batches(df, *args)

    monkeypatch.setattr(near_dedup, "map_batches", map_batches_spy)
    # Synthetic data: 400 copies of one text, each with three words removed.
    rng = random.Random(5)
    words = generate_text(0, 40).split()
    texts = [
        " ".join(words[pos] for pos in sorted(rng.sample(range(40), 37)))
        for _ in range(400)
    ]
    groups = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert collect_row_counts(groups, "*") == Counter(
        (key, 0, key == 0) for key in range(400)
    )
    assert 0 < sum(alignment_counts) <= 2 * len(texts)


def find_candidate_pairs(
    spark, texts: list[list[int]], similarity: float
) -> set[tuple[int, int]]:
    """Put all texts in one bucket and return the pairs sharing a bucket after prefix filtering."""
    rows = [
        (0, node, node, np.uint32(words).tobytes()) for node, words in enumerate(texts)
    ]
    texts_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, cluster bigint, words binary"
    )
    filtered_df = near_dedup._apply_prefix_filter(
        texts_df.drop("words"), texts_df.select("node", "words"), similarity
    )
    buckets = defaultdict(list)
    for bucket, node in sorted(collect_row_counts(filtered_df, "bucket", "node")):
        buckets[bucket].append(node)
    return {pair for nodes in buckets.values() for pair in combinations(nodes, 2)}


def test_prefix_filter_prunes_pairs_with_incompatible_lengths(spark):
    # Synthetic data: word 0 is the rarest word in the four texts that contain it.
    texts = [list(range(length)) for length in (10, 20, 40, 40)] + [
        list(range(1, 40))
    ] * 5
    candidate_pairs = find_candidate_pairs(spark, texts, 0.8)
    assert candidate_pairs == set(combinations(range(2, 9), 2))


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 1])
def test_prefix_filter_retains_similar_pairs_of_any_length(spark, similarity):
    rng, texts = random.Random(6), [[], []]
    for length in range(1, 31):
        words = rng.choices(range(150), k=length)
        max_edits = int((1 - similarity) * length + 1e-9)
        texts += [
            words,
            words[max_edits:],
            [*words[: length - max_edits], *range(200, 200 + max_edits)],
        ]
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = {
        (a, b) for a, b in pairs if is_similar(texts[a], texts[b], similarity)
    }
    assert len(similar_pairs) > 60 and similar_pairs <= find_candidate_pairs(
        spark, texts, similarity
    )
