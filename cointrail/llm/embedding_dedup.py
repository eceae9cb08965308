"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane, and a vector close to the plane goes
to both sides (Dasgupta and Sinha, "Randomized partition trees for exact nearest neighbor search",
2013). Vectors are compared only within leaves, in double precision, and verified links are merged
into connected components. The planes are derived from the seed, so there is no index to fit or store.

Shuffling a vector to a leaf costs about as much as comparing it with a few thousand others there.
Leaves are therefore large, which keeps the trees shallow and few, and are compared in row chunks.

Pairs are never shuffled. Identical vectors are deduplicated first; a link is counted only in the
first leaf that its endpoints share; and vectors within half the threshold angle of the same pivot
are guaranteed to link to each other, so they are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import acos, ceil, cos, log, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.llm import arrays
from cointrail.llm.groups import TILE_KEY, tiles, with_representatives
from cointrail.llm.runtime import workspace
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize, materialize_with_count

LEAF_SIZE = 4_096
BLOCK_ROWS = 8_192

_NUM_PROJECTIONS = 4_096
_VALUES_PER_STEP = 100_000
_COSINES_PER_CHUNK = 500_000


@dataclass(frozen=True)
class Forest:
    """Spill trees of `depth` splits. Vectors within `margin` standard deviations of a plane spill."""

    trees: int
    depth: int
    margin: float
    seed: int

    @classmethod
    def sized(
        cls,
        num_leaves: float,
        usual: float,
        threshold: float,
        spill: float,
        miss_rate: float,
        seed: int,
    ) -> "Forest":
        """Choose a depth that reduces pairs at the typical cosine `usual` by a factor of `num_leaves`,
        and enough trees that a pair exactly at `threshold` is missed with probability `miss_rate`.
        """
        margin = NormalDist().inv_cdf((1 + spill) / 2)
        depth = ceil(
            log(max(num_leaves, 1)) / -log(1 - _separation_probability(usual, margin))
        )
        tree_miss_rate = 1 - (1 - _separation_probability(threshold, margin)) ** depth
        return cls(
            ceil(log(miss_rate) / log(tree_miss_rate)) if tree_miss_rate else 1,
            depth,
            margin,
            seed,
        )

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, leaf id) assignments. A node's id is the hash of its path."""
        count, dimension = unit_vectors.shape
        directions = _generate_projections(self.seed, dimension)
        assignments = []
        for root in np.random.SeedSequence([self.seed, dimension]).generate_state(
            self.trees, "u8"
        ):
            indices = np.arange(count)
            nodes = np.full(count, root)
            for _ in range(self.depth):
                projections = np.einsum(
                    "ij,ij->i",
                    unit_vectors[indices],
                    directions[nodes % _NUM_PROJECTIONS],
                )
                left = projections <= self.margin
                right = projections >= -self.margin
                indices = np.concatenate([indices[left], indices[right]])
                nodes = arrays.mix(np.concatenate([nodes[left] + 1, nodes[right] + 2]))
            assignments.append((indices, nodes.view(np.int64)))
        return tuple(map(np.concatenate, zip(*assignments)))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    leaf_size: int = LEAF_SIZE,
    spill: float = 0.1,
    miss_rate: float = 1e-3,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning each row's id, `n_links`, `component_id` and `kept`.

    Two rows are linked if their cosine similarity is at least `threshold` and they share a leaf. A
    pair at the threshold is missed with probability `miss_rate`, and closer pairs far less often.
    `n_links` counts directly linked rows, `component_id` is the smallest id in the connected
    component, and the row with that id is kept. `spill` is the fraction of vectors that a split
    sends to both sides.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Rows with null or duplicate ids
    are processed normally, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        _hash_vector(vector).alias("digest"),
        vector.alias("vector"),
    )
    with workspace(vectors.sparkSession) as persist_result:
        points, count = materialize_with_count(
            rows.groupBy("digest")
            .agg(
                F.first("vector").alias("vector"),
                F.count("*").alias("copies"),
                F.min("id").alias("least"),
            )
            .filter("digest IS NOT NULL")
            .withColumn("node", F.monotonically_increasing_id())
        )
        # Depth alone can't separate pairs above half the threshold similarity from true links.
        typical_cosine = min(_mean_cosine(points, count), threshold / 2)
        forest = Forest.sized(
            count / leaf_size, typical_cosine, threshold, spill, miss_rate, seed
        )
        points = _assign_pivot_clusters(
            materialize(points.withColumn("leaves", _leaves(forest))), threshold
        )
        matches = materialize(_compare_in_leaves(points, threshold))
        edges = matches.selectExpr("node AS a", "root AS b").union(
            points.select("node", "cluster")
        )
        components = with_representatives(_with_link_counts(points, matches), edges)
        components = materialize(components.select("digest", "n_links", "leader"))
        component_id = F.coalesce("leader", "id")
        return persist_result(
            lookup_join(rows.drop("vector"), components, ["digest"], "left").select(
                F.col("id").alias(id_col),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("id")).alias("kept"),
            )
        )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = (F.xxhash64(F.lit(salt), vector) for salt in range(2))
    return F.when(
        is_finite & F.exists(vector, lambda value: value != 0), F.array(*hashes)
    )


def _mean_cosine(points: DataFrame, count: int) -> float:
    """Return the expected cosine of a random pair: the squared norm of the mean unit vector."""

    def sum_unit_vectors(batches):
        for batch in batches:
            for _, unit_vectors in _iter_unit_vectors(batch["vector"]):
                yield pa.record_batch({"total": [unit_vectors.sum(axis=0)]})

    partial_sums = points.select("vector").mapInArrow(
        sum_unit_vectors, "total array<double>"
    )
    by_axis = partial_sums.select(
        F.size("total").alias("length"), F.posexplode("total")
    )
    means = by_axis.groupBy("length", "pos").agg(
        (F.sum("col") / max(count, 1)).alias("mean")
    )
    return means.selectExpr("sum(mean * mean)").first()[0] or 0.0


def _leaves(forest: Forest) -> Column:
    @F.arrow_udf("array<bigint>")
    def get_sorted_leaves(vectors: pa.Array) -> pa.Array:
        chunks = (
            (rows, *forest.leaves(unit_vectors))
            for rows, unit_vectors in _iter_unit_vectors(vectors)
        )
        row, leaf = map(
            np.concatenate,
            zip(*((rows[indices], leaf) for rows, indices, leaf in chunks)),
        )
        return arrays.to_list_array(
            leaf[np.lexsort((leaf, row))], arrays.lengths_to_offsets(np.bincount(row))
        )

    return get_sorted_leaves("vector")


def _assign_pivot_clusters(points: DataFrame, threshold: float) -> DataFrame:
    """Add `cluster`: an oversized leaf's pivot within half the threshold angle, or the node itself."""

    @F.arrow_udf("boolean")
    def is_near_pivot(vectors: pa.Array, pivot_vectors: pa.Array) -> pa.Array:
        cosines = np.zeros(len(vectors))
        for (rows, unit_vectors), (_, unit_pivots) in zip(
            _iter_unit_vectors(vectors), _iter_unit_vectors(pivot_vectors)
        ):
            cosines[rows] = np.einsum("ij,ij->i", unit_vectors, unit_pivots)
        return pa.array(cosines >= cos(acos(threshold) / 2) + 1e-9)

    members = points.select(
        "node", "digest", "vector", F.explode("leaves").alias("bucket")
    )
    pivots = materialize(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            F.min_by("node", F.col("digest")[0]).alias("node"),
        )
        .filter(F.col("count") > BLOCK_ROWS)
        .join(points, "node")
        .selectExpr("bucket", "node AS pivot", "digest[0] AS rank", "vector AS centre")
    )
    pivot_matches = lookup_join(members, pivots, ["bucket"]).filter(
        is_near_pivot("vector", "centre")
    )
    assignments = materialize(
        pivot_matches.groupBy("node").agg(F.min_by("pivot", "rank").alias("cluster"))
    )
    joined = points.join(assignments, "node", "left")
    return materialize(joined.withColumn("cluster", F.coalesce("cluster", "node")))


def _compare_in_leaves(points: DataFrame, threshold: float) -> DataFrame:
    """Return `(node, links, root)` per tile: a node's linked row count and local component root."""
    members = points.selectExpr(
        "*", "posexplode(leaves) AS (place, bucket)"
    ).selectExpr(
        "bucket",
        "node",
        "cluster",
        "copies",
        "vector",
        "slice(leaves, 1, place) AS earlier",
    )
    by_tile = tiles(members, BLOCK_ROWS).groupBy(*TILE_KEY)
    return by_tile.applyInArrow(
        lambda tile: _compare_tile(threshold, tile),
        "node bigint, links bigint, root bigint",
    )


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    node, cluster, copies, block = (
        tile[name].to_numpy() for name in ("node", "cluster", "copies", "block")
    )
    side = node if tile["first_block"][0] == tile["second_block"][0] else block
    unit_vectors = np.concatenate(
        [chunk for _, chunk in _iter_unit_vectors(tile["vector"].combine_chunks())]
    )
    earlier_leaves = _EarlierLeaves(tile["earlier"].combine_chunks())
    link_counts = np.zeros(len(node))
    root = np.arange(len(node))
    for a, b in _find_similar_pairs(unit_vectors, threshold):
        is_candidate = (side[a] != side[b]) & (cluster[a] != cluster[b])
        a, b = earlier_leaves.not_shared(a[is_candidate], b[is_candidate])
        link_counts += np.bincount(a, copies[b], len(node)) + np.bincount(
            b, copies[a], len(node)
        )
        root = arrays.union_components(root, a, b)
    matches = pa.table(
        {"node": node, "links": link_counts.astype(np.int64), "root": node[root]}
    )
    return matches.filter(link_counts > 0)


def _find_similar_pairs(
    unit_vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs `a < b` with a cosine of at least `threshold`, in chunks of `a`."""
    chunk_rows = max(_COSINES_PER_CHUNK // len(unit_vectors), 1)
    for start in range(0, len(unit_vectors), chunk_rows):
        remaining = unit_vectors[start:]
        a, b = np.divmod(
            np.flatnonzero(remaining[:chunk_rows] @ remaining.T >= threshold),
            len(remaining),
        )
        yield start + a[a < b], start + b[a < b]


class _EarlierLeaves:
    """For each row of a tile, the leaves that contain it and sort before the tile's own leaf."""

    def __init__(self, leaf_lists: pa.Array):
        leaves, self._offsets = arrays.to_ragged_values(leaf_lists)
        self._leaves = np.unique(leaves, return_inverse=True)[1]
        self._held = (
            arrays.offsets_to_row_indices(self._offsets) * len(leaves) + self._leaves
        )

    def not_shared(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that share no earlier leaf."""
        leaves = self._leaves
        offsets = self._offsets
        row_leaf_keys = self._held
        for position in range(np.diff(offsets).max()):
            if not len(a):
                break
            lookup_keys = b * len(leaves) + leaves.take(
                offsets[a] + position, mode="clip"
            )
            is_shared = (
                row_leaf_keys.take(
                    np.searchsorted(row_leaf_keys, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            is_new = ~is_shared | (offsets[a] + position >= offsets[a + 1])
            a, b = a[is_new], b[is_new]
        return a, b


def _with_link_counts(points: DataFrame, matches: DataFrame) -> DataFrame:
    cluster_sizes = materialize(
        points.groupBy("cluster").agg(F.sum("copies").alias("in_ball"))
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        lookup_join(
            points.select("node", "cluster", "digest", "least"),
            cluster_sizes,
            ["cluster"],
        )
        .join(link_counts, "node", "left")
        .selectExpr(
            "node", "digest", "least", "in_ball - 1 + coalesce(links, 0) AS n_links"
        )
    )


def _iter_unit_vectors(vectors: pa.Array):
    """Yield row indices and their L2-normalized vectors, in chunks of equal dimension."""
    values, offsets = arrays.to_ragged_values(vectors)
    lengths = np.diff(offsets)
    for dimension in np.unique(lengths):
        rows = np.flatnonzero(lengths == dimension)
        for chunk in arrays.chunk_by_size(lengths[rows], _VALUES_PER_STEP):
            matrix = values[offsets[rows[chunk], None] + np.arange(dimension)].astype(
                np.float64
            )
            # Scaling by a power of two is exact, and keeps the squares from overflowing.
            matrix = np.ldexp(
                matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
            )
            yield rows[chunk], matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@cache
def _generate_projections(seed: int, dimension: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal(
        (_NUM_PROJECTIONS, dimension)
    )


def _separation_probability(cosine: float, margin: float) -> float:
    """Return the probability that two vectors with the given cosine share no side of a split.

    Their projections are standard normal variables with the cosine as their correlation.
    """
    if cosine >= 1:
        return 0.0
    normal, step = NormalDist(), 0.002
    midpoints = np.arange(margin + step / 2, margin + 8, step)
    opposite_side_probs = (
        normal.cdf((-margin - cosine * x) / sqrt(1 - cosine**2)) for x in midpoints
    )
    return (
        2
        * step
        * sum(normal.pdf(x) * prob for x, prob in zip(midpoints, opposite_side_probs))
    )
