"""Test that shards are balanced, contain each row once, and are shuffled uniformly and reproducibly."""

import zlib
from collections import Counter

import numpy as np
import pytest

from cointrail.llm import queries
from cointrail.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.support import collect_row_counts


def assert_balanced_and_contiguous(shards_df, shard_count: int) -> None:
    slot_counts = collect_row_counts(shards_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slot_counts.elements())
    counts = [shard_sizes[shard] for shard in range(shard_count)]
    assert max(counts) - min(counts) <= 1
    assert slot_counts == Counter(
        (shard, slot) for shard, n in enumerate(counts) for slot in range(n)
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6_000))
    assert len(permutation_counts) == 6 and all(
        900 < count < 1_100 for count in permutation_counts.values()
    )


def test_order_is_random_and_depends_only_on_seed(spark):
    docs_df = spark.range(1_003).selectExpr(
        "id AS doc_id", "if(id < 400, 'copy', string(id)) AS text"
    )

    def get_shuffled_ids(df, seed: int) -> list[int]:
        shards_df = write_shuffled_shards(df, 5, seed=seed, bucket_bytes=500)
        assert_balanced_and_contiguous(shards_df, 5)
        return [
            doc_id
            for *_, doc_id in sorted(
                collect_row_counts(shards_df, "shard", "slot", "doc_id")
            )
        ]

    shuffled_ids = get_shuffled_ids(docs_df, seed=0)
    assert sorted(shuffled_ids) == list(range(1_003))
    assert abs(np.corrcoef(shuffled_ids, range(1_003))[0, 1]) < 0.1
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.1
    assert (
        shuffled_ids
        == get_shuffled_ids(docs_df.repartition(3), seed=0)
        != get_shuffled_ids(docs_df, seed=-1)
    )


def test_writes_all_edge_case_rows(odd_documents, no_documents, tmp_path):
    shards_df = write_shuffled_shards(odd_documents, 24, str(tmp_path / "shards"))
    columns = "doc_id", "text", "lang", "key", "`a.b`"
    assert collect_row_counts(shards_df, *columns) == collect_row_counts(
        odd_documents, *columns
    )
    assert_balanced_and_contiguous(shards_df, 24)
    assert (tmp_path / "shards" / "shard=0").is_dir()
    assert write_shuffled_shards(no_documents, 24).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_shuffled_shards(no_documents, 24, str(tmp_path / "shards"))


def test_shard_manifest_matches_source_documents(spark, sample_dir):
    manifest_df = queries.shuffled_shards(spark, sample_dir)
    docs = collect_row_counts(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = (
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in docs
    )
    assert collect_row_counts(manifest_df, "doc_id", "size", "text_crc32") == Counter(
        expected
    )
    assert_balanced_and_contiguous(manifest_df, 24)
