"""Multi-hop tracing of the possible sources and destinations of coins.

Each hop looks up its frontier in the ledger tables, so shuffle and write volume scale with the
traversed subgraph rather than with the whole ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import (
    ADDRESS_KEY,
    OUTPOINT_KEY,
    PREVOUT_KEY,
    TX_KEY,
    Ledger,
    as_prevouts,
)
from cointrail.operators import hops
from cointrail.scaling.skew import lookup_join, probe, apply_bloom_filter
from cointrail.scaling.traversal import breadth_first_search
from cointrail.sources.scratch import materialize_if_large


def find_downstream_transactions(ledger: Ledger, target: str, depth: int) -> DataFrame:
    """Return `(tx_hash, hop)` for transactions up to `depth` hops downstream of the target."""

    def get_child_edges(nodes: DataFrame) -> DataFrame:
        return _get_spend_edges(
            ledger, probe(ledger.output_rows, nodes.toDF(*TX_KEY), TX_KEY)
        )

    seeds = _get_spend_edges(ledger, hops.filter_outputs_to(ledger.output_rows, target))
    return breadth_first_search(
        seeds.selectExpr("tx_hash AS node"), get_child_edges, depth
    ).toDF(*TX_KEY, "hop")


def forward(ledger: Ledger, target: str, depth: int) -> DataFrame:
    """Return the addresses paid by transactions up to `depth` hops downstream of the target."""
    outputs = probe(
        ledger.output_rows, find_downstream_transactions(ledger, target, depth), TX_KEY
    )
    return _aggregate_by_address(outputs, "received_btc")


def backward(ledger: Ledger, target: str, depth: int) -> DataFrame:
    """Return the addresses whose outputs were spent up to `depth` hops upstream of the target."""

    def get_parent_edges(nodes: DataFrame) -> DataFrame:
        return hops.get_spends_for_transactions(ledger, nodes.toDF(*TX_KEY)).select(
            *TX_KEY, "prev_tx"
        )

    seeds = hops.filter_outputs_to(ledger.output_rows, target).selectExpr(
        "tx_hash AS node"
    )
    upstream_txs = breadth_first_search(seeds, get_parent_edges, depth).toDF(
        *TX_KEY, "hop"
    )
    spent = (
        probe(ledger.input_rows, upstream_txs, TX_KEY)
        .groupBy(*PREVOUT_KEY)
        .agg(F.min("hop").alias("hop"))
    )
    return _aggregate_by_address(
        probe(as_prevouts(ledger.output_rows), spent, PREVOUT_KEY), "spent_btc"
    )


def find_shortest_paths(
    ledger: Ledger, targets: hops.Targets, exits: DataFrame, depth: int
) -> DataFrame:
    """Return a shortest path from each target to each exit as `(target, address, hops, tx_path)`.

    Traversal stops at outputs paying an address in `exits`, such as an exchange. Ties between
    shortest paths are broken by transaction hash order.
    """
    exits = materialize_if_large(exits.select("address").distinct())

    def get_child_edges(nodes: DataFrame) -> DataFrame:
        outputs = probe(
            ledger.output_rows.drop("value_btc"), nodes.toDF(*TX_KEY), TX_KEY
        )
        return _get_spend_edges(
            ledger,
            lookup_join(materialize_if_large(outputs), exits, ADDRESS_KEY, "left_anti"),
        )

    seeds = hops.get_spends_for_outputs(ledger, hops.receipts(ledger, targets))
    seeds = seeds.selectExpr("address AS target", "tx_hash AS node")
    paths = breadth_first_search(
        seeds, get_child_edges, depth, with_paths=True
    ).selectExpr(
        "target", "node AS tx_hash", "struct(hop AS hops, path AS tx_path) AS route"
    )
    exit_payments = probe(
        apply_bloom_filter(ledger.output_rows, paths, TX_KEY), exits, ADDRESS_KEY
    )
    exit_payments = materialize_if_large(
        exit_payments.select(*TX_KEY, "address").distinct()
    )
    return (
        lookup_join(
            exit_payments, apply_bloom_filter(paths, exit_payments, TX_KEY), TX_KEY
        )
        .groupBy("target", "address")
        .agg(F.min("route").alias("route"))
        .select("target", "address", "route.*")
    )


def _get_spend_edges(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Return `(prev_tx, tx_hash)` edges from each output's transaction to those that spend it."""
    outpoints = as_prevouts(outputs.select(*OUTPOINT_KEY))
    return probe(ledger.input_rows, outpoints, PREVOUT_KEY, distinct=True).select(
        "prev_tx", *TX_KEY
    )


def _aggregate_by_address(outputs: DataFrame, total_alias: str) -> DataFrame:
    return (
        outputs.filter("address IS NOT NULL")
        .distinct()
        .groupBy("address")
        .agg(
            F.min("hop").alias("first_hop"),
            F.count("*").alias("output_count"),
            F.sum("value_btc").alias(total_alias),
        )
    )
