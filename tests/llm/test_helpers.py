"""Tests for the helpers shared by the LLM operators."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cointrail.llm import arrays
from cointrail.llm.groups import TILE_KEY, merge_overlapping_buckets, tiles
from cointrail.llm.rows import assign_unique_keys
from cointrail.llm.words import split_words
from tests.llm.support import collect_row_counts


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\0", max_size=30), min_size=1))
def test_word_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected_words = [word for text in texts for word in text.split()]
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_count_keys_preserves_counts_when_key_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(arrays, "MAX_TALLIED_KEYS", 40)
    chunks = np.random.default_rng(0).integers(0, 60, (30, 9))
    partial_counts = list(arrays.count_keys(chunks))
    total = Counter()
    for keys, counts in partial_counts:
        total.update(dict(zip(keys, counts)))
    assert len(partial_counts) > 1
    assert total == Counter(chunks.ravel())


def test_keys_are_unique_and_independent_of_partitioning(odd_documents):
    keys = collect_row_counts(
        assign_unique_keys(odd_documents, "doc_id"), "key", "row.text"
    )
    assert len({key for key, _ in keys}) == odd_documents.count()
    assert keys == collect_row_counts(
        assign_unique_keys(odd_documents.repartition(5), "doc_id"), "key", "row.text"
    )


def test_duplicate_rows_get_distinct_keys(spark):
    keyed_df = assign_unique_keys(
        spark.range(2_500).selectExpr("7 AS doc_id", "map('a', 1) AS tags"), "doc_id"
    )
    assert keyed_df.select("key").distinct().count() == keyed_df.count() == 2_500


def test_tiles_are_bounded_and_cover_each_cross_cluster_pair_once(spark):
    cluster_ids = [0] * 60 + [60] * 30 + [90] * 3 + list(range(93, 120))
    members = [(1, node, cluster) for node, cluster in enumerate(cluster_ids)] + [
        (2, 0, 0)
    ]
    members_df = spark.createDataFrame(
        members, "bucket bigint, node bigint, cluster bigint"
    )
    rows = tiles(members_df, block_rows=10).collect()
    pair_counts = Counter()
    for tile in {tuple(row[name] for name in TILE_KEY) for row in rows}:
        tile_members = sorted(
            (r.node, r.block)
            for r in rows
            if tuple(r[name] for name in TILE_KEY) == tile
        )
        assert len(tile_members) <= 35
        for (a, block_a), (b, block_b) in combinations(tile_members, 2):
            if cluster_ids[a] != cluster_ids[b] and (
                tile[1] == tile[2] or block_a != block_b
            ):
                pair_counts[a, b] += 1
    pairs = combinations(range(len(cluster_ids)), 2)
    assert pair_counts == Counter(
        (a, b) for a, b in pairs if cluster_ids[a] != cluster_ids[b]
    )
    assert tiles(
        members_df.filter("bucket = 1 AND cluster = 0"), block_rows=10
    ).isEmpty()


def test_buckets_are_merged_only_when_it_reduces_row_count(spark):
    min_hash_node = spark.range(200).orderBy(F.xxhash64("id")).first().id
    others = [node for node in range(200) if node != min_hash_node]
    high_overlap = [
        (bucket, node) for bucket in range(5) for node in (min_hash_node, *others[:19])
    ]
    low_overlap = [
        (bucket, node)
        for bucket in range(5)
        for node in (min_hash_node, *others[bucket::5])
    ]

    def merge_and_collect(members: list) -> list:
        members_df = spark.createDataFrame(members, "bucket bigint, node bigint")
        return merge_overlapping_buckets(
            members_df.withColumn("cluster", F.col("node")), 10
        ).collect()

    rows = merge_and_collect(high_overlap)
    assert len(rows) == 20 and len({row.bucket for row in rows}) == 1
    assert sorted(
        (bucket, row.node) for row in rows for bucket in row.origins
    ) == sorted(high_overlap)
    unmerged = sorted(
        (row.bucket, row.node, row.origins) for row in merge_and_collect(low_overlap)
    )
    assert unmerged == sorted((bucket, node, [bucket]) for bucket, node in low_overlap)
