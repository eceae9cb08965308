"""PageRank and community detection on the address payment graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import Ledger
from cointrail.operators.flows import map_addresses_to_parties, get_payment_pairs
from cointrail.operators.wallets import assign_group_ids
from cointrail.scaling.communities import find_communities
from cointrail.scaling.skew import HotKeys, PinnedRows
from cointrail.sources import scratch

_NODE_KEYS = ["node"]


def compute_pagerank(
    ledger: Ledger, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each address's PageRank as `(address, score)`. The scores sum to 1.

    A score is `base_score + damping * inflow`. The base score evenly redistributes the rank mass
    that didn't flow along an edge, so each iteration stores only the inflows and their sum.
    """
    indexed_addresses = ledger.addresses.withColumn(
        "node", F.monotonically_increasing_id()
    )
    with scratch.scope(indexed_addresses.sparkSession) as persist_result:
        nodes, node_count = scratch.materialize_with_count(indexed_addresses)
        inflows = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
        base_score = 1 / max(node_count, 1)

        def compute_score(base_score: float) -> Column:
            return F.coalesce("inflow", F.lit(0.0)) * damping + base_score

        with PinnedRows(_build_indexed_edges(ledger, nodes), _NODE_KEYS) as edges:
            for _ in range(iterations if node_count else 0):
                inflows, total_inflow = scratch.materialize_with_metric(
                    edges.join(inflows, "left")
                    .groupBy(F.col("next_node").alias("node"))
                    .agg(
                        F.sum(compute_score(base_score) / F.col("degree")).alias(
                            "inflow"
                        )
                    ),
                    F.sum("inflow"),
                )
                base_score = (1 - damping * (total_inflow or 0.0)) / node_count
        scores = nodes.join(inflows, _NODE_KEYS, "left")
        return persist_result(
            scores.select("address", compute_score(base_score).alias("score"))
        )


def detect_communities(ledger: Ledger) -> DataFrame:
    """Return `(address, community_id, community_size)` for groups that mostly trade internally.

    A community's ID is its minimum address; an address without payments forms a singleton. The
    algorithm runs on 64-bit address hashes, which shuffle far faster and break ties
    deterministically. A hash collision only puts the two addresses in the same community.
    """
    address_hash = F.when(F.isnotnull("address"), F.xxhash64("address"))
    hashed_ledger = ledger.with_outputs(
        ledger.output_rows.withColumn("address", address_hash)
    )
    labels = find_communities(
        get_payment_pairs(hashed_ledger.with_packed_hashes()).toDF("a", "b")
    )
    members = (
        ledger.addresses.withColumn("node", address_hash)
        .join(labels, _NODE_KEYS)
        .drop("node")
    )
    return assign_group_ids(ledger, scratch.materialize_if_large(members), "community")


def _build_indexed_edges(ledger: Ledger, nodes: DataFrame) -> DataFrame:
    """Return `(node, next_node, degree)`. Numeric IDs are far cheaper to shuffle than addresses."""
    edges = get_payment_pairs(
        map_addresses_to_parties(ledger, nodes.toDF("address", "party"))
    )
    edges = scratch.materialize_if_large(edges.toDF("node", "next_node"))
    out_degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    return HotKeys.measure(edges, _NODE_KEYS).join(edges, out_degrees, _NODE_KEYS)
