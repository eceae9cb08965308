"""Modularity-based community detection using the Louvain method with synchronous node updates.

At each level, nodes move to the neighbouring community with the highest modularity gain. The
communities then become the nodes of the next, much smaller, level (Blondel et al., 2008). To stop
neighbours from swapping indefinitely, a node does not move if its best community is smaller than
its own. An iteration is accepted only if it increases modularity, and the algorithm terminates at
the first level with no improvement.
"""

from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cointrail.scaling.coarsening import coarsen, compose_labels
from cointrail.scaling.skew import HotKeys, PinnedRows
from cointrail.sources.scratch import materialize, materialize_with_metric, scope

# Advance to the next, cheaper, level once an iteration's modularity gain is below this threshold.
MIN_SWEEP_GAIN = 0.01

_EPSILON = 1e-12
_NODE_KEYS = ["node"]


def find_communities(edges: DataFrame) -> DataFrame:
    """Return `(node, label)` for every node in the undirected edge list `(a, b)`."""
    with scope(edges.sparkSession) as keep_result:
        edges = _sum_undirected_edges(edges.withColumn("weight", F.lit(1)))
        edges, total_degree = materialize_with_metric(edges, 2 * F.sum("weight"))
        levels = []
        while True:
            symmetric_edges = edges.selectExpr(
                "stack(2, a, b, b, a) AS (a, b)", "weight"
            )
            with PinnedRows(symmetric_edges, ["a"], stored=True) as graph:
                labels, improved = _run_local_moves(graph, total_degree or 1)
            levels.append(labels)
            if not improved:
                return keep_result(compose_labels(levels))
            edges = materialize(_sum_undirected_edges(coarsen(edges, labels)))


def _sum_undirected_edges(edges: DataFrame) -> DataFrame:
    """Sum the weights in both directions into one row per undirected edge."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _run_local_moves(graph: PinnedRows, total_degree: int) -> tuple[DataFrame, bool]:
    """Return one level's `(node, label)` mapping and whether it improves on singleton communities.

    Individually beneficial moves can reduce modularity when applied together. The fraction of
    nodes allowed to move is therefore halved until an iteration improves modularity.
    """
    degrees = graph.rows.groupBy(F.col("a").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = materialize(degrees).selectExpr(
        "*", "node AS label", "degree AS volume"
    )
    best, best_metrics = _evaluate_moves(graph, singletons, total_degree)
    improved, bucket_count = False, 1
    for iteration in count():
        if best_metrics.movers < bucket_count:
            break
        can_move = (
            F.pmod(F.xxhash64(F.lit(iteration), "node"), F.lit(bucket_count)) == 0
        )
        label = F.when(can_move, F.col("wish")).otherwise(F.col("label"))
        moved = best.withColumn("label", label)
        hot_labels = HotKeys.measure(moved, ["label"])
        members = hot_labels.with_aggregates(
            moved.drop("wish"), ["label"], volume=F.sum("degree")
        )
        candidate, candidate_metrics = _evaluate_moves(graph, members, total_degree)
        gain = candidate_metrics.modularity - best_metrics.modularity
        if gain > _EPSILON:
            best = candidate
            best_metrics = candidate_metrics
            improved = True
        else:
            bucket_count *= 2
        if improved and gain < MIN_SWEEP_GAIN:
            break
    return best.select("node", "label"), improved


def _evaluate_moves(
    graph: PinnedRows, members: DataFrame, total_degree: int
) -> tuple[DataFrame, Row]:
    """Return each node's proposed community (`wish`) and a row of metrics.

    The metrics are the number of nodes that would move (`movers`) and the current `modularity`.
    """
    candidates = (
        graph.join(members.selectExpr("node AS a", "label", "volume"))
        .selectExpr(
            "b AS node",
            "label",
            "volume",
            "weight",
            "a = b AS is_loop",
            "NULL AS degree",
        )
        .union(members.selectExpr("node", "label", "volume", "0L", "false", "degree"))
    )
    # Only hub nodes need multi-stage aggregation. All other nodes take a single shuffle.
    hubs, non_hubs = (
        graph.hot.split(candidates, _NODE_KEYS) if graph.hot else (None, candidates)
    )
    moves = _select_best_moves(non_hubs, total_degree, HotKeys())
    if graph.hot:
        moves = moves.union(_select_best_moves(hubs, total_degree, graph.hot))
    metrics = F.expr(
        "struct(count_if(wish != label) AS movers, sum(modularity) AS modularity)"
    )
    return materialize_with_metric(moves, metrics)


def _select_best_moves(
    candidates: DataFrame, total_degree: int, hot_keys: HotKeys
) -> DataFrame:
    """Select the best candidate community for each node.

    In `candidates`, `degree` is set only on the row for the node's current community.
    """
    community_weights = (
        hot_keys.cluster(candidates, _NODE_KEYS)
        .groupBy("node", "label", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(if(is_loop, 0, weight)) AS to_others"),
            F.max("degree").alias("own_degree"),
        )
    )
    is_current = F.isnotnull("own_degree")
    volume_without_node = F.col("volume") - F.coalesce("own_degree", F.lit(0))
    gain = F.col("to_others") - F.col("degree") / total_degree * volume_without_node
    excess_weight = F.col("weight") - F.col("degree") / total_degree * F.col("volume")
    community = F.struct("volume", "label")
    best_community = F.max(F.struct(gain, is_current, community.alias("community")))[
        "community"
    ]
    current_community = F.max(F.when(is_current, community))
    return (
        hot_keys.with_aggregates(
            community_weights, _NODE_KEYS, degree=F.max("own_degree")
        )
        .groupBy("node")
        .agg(
            F.max("degree").alias("degree"),
            current_community["label"].alias("label"),
            F.greatest(current_community, best_community)["label"].alias("wish"),
            F.sum(F.when(is_current, excess_weight / total_degree)).alias("modularity"),
        )
    )
