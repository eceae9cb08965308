"""Tests that skew-aware operators match the standard ones and spread hot keys across partitions."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cointrail.scaling import skew
from cointrail.scaling.communities import find_communities
from cointrail.scaling.components import connected_components
from cointrail.scaling.ordering import (
    with_running_aggregates,
    with_running_aggregates_skew_aware,
    top_k_per_group,
)
from cointrail.scaling.skew import HotKeys, PinnedRows, lookup_join, tiled_join
from cointrail.scaling.traversal import breadth_first_search
from cointrail.sources.scratch import materialize, has_small_inputs
from tests.support.plans import get_query_plan
from tests.support.tables import collect_sorted_rows

KEY = ["key"]


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which about 90% of the rows have key 0."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )


def get_max_partition_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def make_edges_df(spark, edges: list[tuple[str, str]]):
    return spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))


def collect_components(labels_df) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in collect_sorted_rows(labels_df):
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_sampling_detects_hot_key_at_default_thresholds(spark):
    hot_keys = HotKeys.measure(make_skewed_df(spark, 2_000_000), KEY)
    assert hot_keys
    assert (hot_keys.key_count, hot_keys.greatest) == (
        1,
        pytest.approx(1_800_000, rel=0.05),
    )


def test_hot_key_is_detected_in_highly_compressed_data(spark):
    single_key_df = materialize(
        spark.range(20_000_000, numPartitions=4).selectExpr("7 AS key")
    )
    hot_keys = HotKeys.measure(single_key_df, KEY)
    assert hot_keys.replicate(
        spark.sql("SELECT 7 AS key"), KEY
    ).count() == pytest.approx(400, rel=0.05)


@pytest.mark.parametrize("broadcast_keys", [0, skew.MAX_BROADCAST_KEYS])
def test_more_than_a_thousand_hot_keys_are_all_salted(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    hot_keys = HotKeys.measure(
        spark.range(77_000_000).selectExpr("id % 1100 AS key"), KEY
    )
    salt_counts_df = (
        hot_keys.replicate(spark.range(1_200).toDF("key"), KEY).groupBy("key").count()
    )
    assert collect_sorted_rows(salt_counts_df) == [
        (key, 2 if key < 1_100 else 1) for key in range(1_200)
    ]


@pytest.mark.parametrize("other_rows", [0, 200_000])
def test_tiled_join_distributes_asymmetric_key_at_default_thresholds(spark, other_rows):
    def make_join_side(hot_rows: int, column: str):
        df = spark.range(hot_rows + other_rows)
        return materialize(
            df.selectExpr(
                f"if(id < {hot_rows}, 0, id * {hot_rows}) AS key", f"id AS {column}"
            )
        )

    senders_df = make_join_side(499, "sender")
    receivers_df = make_join_side(45_007, "receiver")
    hot_keys = HotKeys.measure(senders_df, KEY), HotKeys.measure(receivers_df, KEY)
    joined_df = tiled_join(senders_df, receivers_df, KEY, hot_keys)
    assert get_max_partition_share(joined_df) * 499 * 45_007 < skew.MATCHES_PER_TASK
    assert not has_small_inputs(joined_df)


def test_uniform_keys_are_not_salted(spark):
    assert not HotKeys.measure(spark.range(2_000_000).toDF("key"), KEY)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_standard_join(large_spark, how):
    skewed_df = make_skewed_df(large_spark, 400)
    lookup_df = large_spark.range(0, 400, 20).selectExpr("id AS key", "-id AS fact")
    assert collect_sorted_rows(
        lookup_join(skewed_df, lookup_df, KEY, how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, KEY, how))


def test_salted_join_distributes_hot_key_across_partitions(large_spark):
    skewed_df = make_skewed_df(large_spark, 400)
    lookup_df = large_spark.range(400).toDF("key")
    assert get_max_partition_share(skewed_df.join(lookup_df, KEY)) > 0.9
    assert get_max_partition_share(lookup_join(skewed_df, lookup_df, KEY)) < 0.5
    with PinnedRows(skewed_df, KEY) as pinned:
        assert get_max_partition_share(pinned.join(lookup_df)) < 0.7


def test_tiled_join_distributes_hot_key_and_matches_standard_join(any_spark):
    left_df = make_skewed_df(any_spark, 60)
    right_df = make_skewed_df(any_spark, 40).toDF("key", "other")
    joined_df = tiled_join(left_df, right_df, KEY)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, KEY)
    )
    assert get_max_partition_share(joined_df) < 0.5


@pytest.mark.parametrize("group", [KEY, []])
def test_partitioned_running_aggregates_match_standard_window(large_spark, group):
    df = make_skewed_df(large_spark, 300).withColumn(
        "amount", F.expr("decimal(id) / 8 - 20")
    )
    order_by = [F.expr("id % 7").desc(), "id"]
    aggregates = {
        "sums": {"before": F.col("amount")},
        "maxima": {"highest": F.col("id")},
    }
    actual_df = with_running_aggregates(df, group, order_by, **aggregates)
    expected_df = with_running_aggregates(
        df, group, order_by, **aggregates, large_groups=False
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    if group:
        assert collect_sorted_rows(
            with_running_aggregates_skew_aware(df, group, order_by, **aggregates)
        ) == collect_sorted_rows(expected_df)


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(make_skewed_df(spark, 100), KEY, [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_query_plan(top_k_df)
    assert collect_sorted_rows(top_k_df.filter("key = 0")) == [(0, 98, 2), (0, 99, 1)]


def test_connected_components_of_long_path_star_and_cycle(any_spark):
    path = [f"p{i}" for i in random.Random(0).sample(range(10_000), 150)]
    spokes = [f"s{i}" for i in range(60)] + ["", "s\0a", "s\0b"]
    edges = [*zip(path, path[1:]), *(("hub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("alone", "alone")]
    expected = {frozenset(path), frozenset([*spokes, "hub"]), frozenset("xyz")}
    assert (
        collect_components(connected_components(make_edges_df(any_spark, edges)))
        == expected
    )


def test_bfs_respects_depth_limit_and_handles_cycles(spark):
    edges_df = make_edges_df(
        spark, [tuple(edge) for edge in ("ab", "bc", "ca", "ac", "cd", "de")]
    )
    seeds_df = spark.sql("SELECT 'a' AS node")
    visited_df = breadth_first_search(
        seeds_df, lambda frontier: edges_df.join(frontier.toDF("a"), "a"), depth=3
    )
    assert collect_sorted_rows(visited_df) == [("a", 1), ("b", 2), ("c", 2), ("d", 3)]
    with pytest.raises(ValueError, match="depth"):
        breadth_first_search(seeds_df, lambda frontier: edges_df, depth=0)


def test_community_detection_recovers_ring_of_cliques(any_spark):
    cliques = [[f"{prefix}{i}" for i in range(7)] for prefix in "abcde"]
    edges = [(a, b) for clique in cliques for a in clique for b in clique if a < b]
    edges += [(cliques[i - 1][0], clique[1]) for i, clique in enumerate(cliques)]
    communities = collect_components(find_communities(make_edges_df(any_spark, edges)))
    assert communities == set(map(frozenset, cliques))


def test_community_detection_recovers_large_sparse_clusters(spark):
    rng = random.Random(0)
    clusters = [[f"{rng.random()}" for _ in range(1_000)] for _ in range(4)]
    edges = [
        pair
        for cluster in clusters
        for pair in combinations(cluster, 2)
        if rng.random() < 0.06
    ]
    edges += [(clusters[i - 1][0], cluster[1]) for i, cluster in enumerate(clusters)]
    assert collect_components(find_communities(make_edges_df(spark, edges))) == set(
        map(frozenset, clusters)
    )
