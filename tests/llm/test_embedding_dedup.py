"""Test near-duplicate embedding detection against a brute-force comparison of all pairs."""

from collections import Counter

import numpy as np
import pytest

from cointrail.llm import embedding_dedup
from cointrail.llm.embedding_dedup import Forest, find_near_duplicate_vectors
from tests.llm.support import (
    collect_row_counts,
    reference_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("block_rows", [60, embedding_dedup.BLOCK_ROWS])
def test_neighbour_counts_and_components_match_brute_force(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    normal = np.random.default_rng(0).standard_normal
    centroid = normal(24)
    tight = centroid + 0.03 * normal((150, 24))
    loose = centroid + 0.4 * normal((30, 24))
    vectors = np.vstack(
        [normal((150, 24)), tight, loose, normal((40, 24)).cumsum(axis=0)]
    )
    vectors = np.vstack([vectors, vectors[::7], vectors[::21]])
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(2)
    result = find_near_duplicate_vectors(df, leaf_size=50, miss_rate=1e-6)
    expected = (
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in components.items()
    )
    assert collect_row_counts(result, "*") == Counter(expected)


def test_large_leaves_find_all_pairs_across_chunks(spark):
    normal = np.random.default_rng(2).standard_normal
    background = normal((4_000, 24))
    cluster = normal(24) + 0.25 * normal((300, 24))
    vectors = np.vstack(
        [background, cluster, background[::4] + 0.4 * normal((1_000, 24))]
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).coalesce(2)
    expected = (
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in components.items()
    )
    assert collect_row_counts(
        find_near_duplicate_vectors(df, miss_rate=1e-6), "*"
    ) == Counter(expected)


def test_deep_forest_meets_target_recall():
    normal = np.random.default_rng(1).standard_normal
    base = l2_normalize(normal((2_000, 64)))
    orthogonal = normal((2_000, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    forest = Forest.sized(
        10_000, usual=0, threshold=0.9, spill=0.1, miss_rate=0.02, seed=0
    )

    def compute_collision_rate(others: np.ndarray) -> float:
        collisions = set(zip(*forest.leaves(base))) & set(zip(*forest.leaves(others)))
        return len({i for i, _ in collisions}) / len(base)

    assert compute_collision_rate(0.9 * base + 0.19**0.5 * orthogonal) > 0.97
    assert compute_collision_rate(orthogonal) < 0.01


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.1]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (None, None)]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).coalesce(2)
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, None]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 21, None)]
    assert collect_row_counts(find_near_duplicate_vectors(df), "*") == Counter(expected)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], SCHEMA).limit(0)
        ).collect()
        == []
    )
