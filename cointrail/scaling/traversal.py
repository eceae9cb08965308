"""Fixed-depth iterative graph traversal."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_if_large,
    scope,
)

# Limits both the query plan size and the recomputation needed after losing an executor.
STEPS_PER_CHECKPOINT = 5


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply `step` to `state` `iterations` times, materializing the state every few steps.

    `step` must read its input DataFrame only once.
    """
    for iteration in range(iterations):
        if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
        state = step(state)
    return state


def validate_depth(depth: int) -> None:
    """Raise `ValueError` if `depth` is below 1, which would exclude even the seed nodes."""
    if depth < 1:
        raise ValueError(f"depth must be at least 1, not {depth}")


def breadth_first_search(
    seeds: DataFrame,
    get_edges: Callable[[DataFrame], DataFrame],
    depth: int,
    with_paths: bool = False,
) -> DataFrame:
    """Return the minimum `hop` of every `node` within `depth` hops, counting `seeds` as hop 1.

    `get_edges` takes a single-column DataFrame of distinct frontier nodes and returns their edges
    as two columns, source and destination, so the rest of the graph is never touched. Any extra
    columns in `seeds` identify independent searches that run together. `with_paths` adds the
    shortest `path`, with ties broken lexicographically.
    """
    validate_depth(depth)
    keys = seeds.columns
    frontier = seeds.distinct()
    if with_paths:
        frontier = frontier.withColumn("path", F.array("node"))
    with scope(seeds.sparkSession) as keep:
        visited = frontier = materialize(frontier.withColumn("hop", F.lit(1)))
        for hop in range(2, depth + 1):
            nodes = frontier.select("node")
            neighbors = get_edges(nodes.distinct() if len(keys) > 1 else nodes)
            neighbors = neighbors.toDF("node", "next_node")
            if with_paths or len(keys) > 1:
                neighbors = lookup_join(
                    materialize_if_large(neighbors.distinct()), frontier, ["node"]
                )
            neighbors = neighbors.withColumn("node", F.col("next_node"))
            if with_paths:
                path = F.min(F.array_append("path", F.col("node")))
                neighbors = neighbors.groupBy(*keys).agg(path.alias("path"))
            else:
                neighbors = neighbors.select(*keys).distinct()
            frontier, frontier_size = materialize_with_count(
                neighbors.join(visited, keys, "left_anti").withColumn("hop", F.lit(hop))
            )
            if not frontier_size:
                break
            visited = visited.unionByName(frontier)
        return keep(visited)
