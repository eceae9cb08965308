"""Connected components by iterative graph contraction.

In each iteration, every task finds the components within its edge partition, each node takes the
lowest-ranked label proposed by any task, and the edges are relabelled. Labels are ranked by a
newly seeded hash, so an iteration removes at least a quarter of the nodes on average, regardless
of graph diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each task processes at most roughly `EDGES_PER_TASK` edges. The algorithm terminates once the
remaining edges fit in a single task.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.scaling.coarsening import coarsen, compose_labels
from cointrail.sources.scratch import materialize, materialize_with_count, scope

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, label)` for every node that has an edge to another node.

    `edges` has string columns `(a, b)`. Each component is labelled with an arbitrary member node.
    """
    with scope(edges.sparkSession) as keep_result:
        levels = []
        while True:
            edges, edge_count = materialize_with_count(_canonicalize_edges(edges))
            task_count = max(ceil(edge_count / EDGES_PER_TASK), 1)
            labels = _select_best_labels(edges, task_count, seed=len(levels))
            if task_count == 1:
                return keep_result(compose_labels([*levels, labels]))
            levels.append(materialize(labels))
            edges = coarsen(edges, levels[-1])


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_best_labels(edges: DataFrame, task_count: int, seed: int) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        local_edges = pd.concat(frames)
        endpoints = np.concatenate([local_edges["a"], local_edges["b"]])
        rank_order = np.argsort(
            np.concatenate([local_edges["a_rank"], local_edges["b_rank"]])
        )
        # Assign node IDs in rank order. Hook each root onto its smallest neighbouring root, then
        # flatten the trees by pointer jumping. Repeat until no edge connects two trees.
        node_ids = np.empty_like(rank_order)
        node_ids[rank_order], nodes = pd.factorize(endpoints[rank_order])
        a, b = np.split(node_ids, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "label": nodes[root]})

    # Range partitioning co-locates a node's edges but can still split a hub across partitions.
    partitioned = (
        edges.coalesce(1)
        if task_count == 1
        else edges.repartitionByRange(task_count, "a", "b")
    )
    ranked_edges = partitioned.select(
        *(F.col(endpoint).cast("binary") for endpoint in ("a", "b")),
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in ("a", "b")
        ),
    )
    local_labels = ranked_edges.mapInPandas(
        label_local_components, "node binary, label binary"
    )
    best_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
    return (
        local_labels.groupBy("node")
        .agg(best_label.alias("label"))
        .select(F.col("node").cast("string"), F.col("label").cast("string"))
    )
