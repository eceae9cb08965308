"""Detection of payment rings: directed cycles of three addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import Ledger
from cointrail.operators import address_codes
from cointrail.operators.flows import build_flow_edges
from cointrail.scaling.skew import lookup_join, tiled_join
from cointrail.sources.scratch import materialize, scope

_EDGE_KEYS = ["from_address", "to_address"]
_RING_KEYS = ["corner", "b", "c"]


def payment_rings(ledger: Ledger) -> DataFrame:
    """Return `(address_a, address_b, address_c, ring_btc)` where a pays b, b pays c and c pays a.

    A ring starts at its minimum address, and `ring_btc` is its minimum edge flow. Each is found
    once, from its lowest-degree node (Suri and Vassilvitskii, "Counting triangles and the curse of
    the last reducer", 2011), which avoids cross joining a hub's payers with its payees.
    """
    with scope(ledger.output_rows.sparkSession) as persist_result:
        encoded_ledger, address_lookup = address_codes.encode(ledger)
        edges = _orient_edges_by_degree(encoded_ledger)
        out_edges = edges.filter("rises").selectExpr(
            "from_address AS corner", "to_address AS b", "flow_btc"
        )
        in_edges = edges.filter("NOT rises").selectExpr(
            "to_address AS corner", "from_address AS c", "flow_btc AS back_btc"
        )
        paths = tiled_join(out_edges, in_edges, ["corner"]).filter("b != c")
        closing_edges = edges.select(*_EDGE_KEYS, "flow_btc").toDF(
            "b", "c", "closing_btc"
        )
        rings = lookup_join(paths, closing_edges, ["b", "c"]).select(
            *_RING_KEYS,
            F.least("flow_btc", "closing_btc", "back_btc").alias("ring_btc"),
        )
        canonical_ring = F.expr(
            "least(array(corner, b, c), array(b, c, corner), array(c, corner, b))"
        )
        return persist_result(
            address_codes.decode(rings, address_lookup, _RING_KEYS).select(
                *(
                    canonical_ring[i].alias(f"address_{suffix}")
                    for i, suffix in enumerate("abc")
                ),
                "ring_btc",
            )
        )


def _orient_edges_by_degree(ledger: Ledger) -> DataFrame:
    """Return the flow edges between addresses that have both incoming and outgoing edges.

    `rises` is true if the destination has the higher degree, with ties broken by address.
    """
    edges = materialize(
        build_flow_edges(ledger).filter("from_address != to_address").drop("tx_count")
    )
    degrees = materialize(
        edges.unpivot([], _EDGE_KEYS, "role", "address")
        .groupBy("address")
        .agg(
            F.count("*").alias("degree"),
            F.expr("count_if(role = 'to_address') AS paid"),
        )
        .filter("paid BETWEEN 1 AND degree - 1")
        .drop("paid")
    )
    for endpoint in _EDGE_KEYS:
        edges = lookup_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    src_rank, dst_rank = (
        F.expr(f"struct({endpoint}_degree AS degree, {endpoint} AS address)")
        for endpoint in _EDGE_KEYS
    )
    return materialize(
        edges.select(*_EDGE_KEYS, "flow_btc", (src_rank < dst_rank).alias("rises"))
    )
