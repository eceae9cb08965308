"""Taint analysis: attribute a target's funds to downstream outputs, pro rata or FIFO."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, ratio, total
from cointrail.ledger import OUTPOINT_KEY, PREVOUT_KEY, TX_KEY, Ledger, as_prevouts
from cointrail.operators import hops, transaction_codes
from cointrail.operators.tags import get_latest_categories
from cointrail.operators.tracing import find_downstream_transactions
from cointrail.scaling.ordering import with_running_aggregates_skew_aware
from cointrail.scaling.skew import (
    HotKeys,
    PinnedRows,
    lookup_join,
    probe,
    apply_bloom_filter,
)
from cointrail.scaling.traversal import iterate_with_checkpoints, validate_depth
from cointrail.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_if_large,
    scope,
)


def pro_rata(ledger: Ledger, target: str, depth: int) -> DataFrame:
    """Propagate taint pro rata for `depth` hops and return `(address, tainted_btc, held_btc)`.

    Outputs paying the target are fully tainted. All other outputs of a transaction have the same
    taint share, the value-weighted mean over its inputs, so shares are computed per transaction,
    and only for transactions downstream of the target.
    """
    with scope(ledger.output_rows.sparkSession) as keep_result:
        ledger, spends = _get_encoded_spends(ledger, target, depth)
        shares = _propagate_taint_shares(spends, target, depth)
        downstream_outputs = probe(
            ledger.output_rows.filter(F.col("address") != target), shares, TX_KEY
        )
        target_outputs = materialize_if_large(hops.receipts(ledger, target)).withColumn(
            "share", F.lit(1.0)
        )
        outputs = as_prevouts(downstream_outputs.distinct().unionByName(target_outputs))
        source_txs = (
            shares.select(*TX_KEY).union(target_outputs.select(*TX_KEY)).toDF("prev_tx")
        )
        spent = (
            apply_bloom_filter(ledger.input_rows, source_txs, ["prev_tx"])
            .select(*PREVOUT_KEY)
            .distinct()
        )
        spent = spent.withColumn("is_spent", F.lit(True))
        tainted_value = F.col("value_btc") * F.col("share")
        return keep_result(
            outputs.join(spent.hint("shuffle_hash"), PREVOUT_KEY, "left")
            .groupBy("address")
            .agg(
                F.sum(tainted_value).alias("tainted_btc"),
                F.sum(F.when(F.col("is_spent"), 0.0).otherwise(tainted_value)).alias(
                    "held_btc"
                ),
            )
            .filter("tainted_btc > 0")
        )


def _get_encoded_spends(
    ledger: Ledger, target: str, depth: int
) -> tuple[Ledger, DataFrame]:
    """Return the ledger with encoded hashes and all spends of the downstream transactions.

    If any code used by the trace has a collision, the trace is retried with a different encoder.
    """
    # Shares depend only on the target address, so null out the others to reduce shuffle size.
    target_or_null = F.when(F.col("address") == target, F.col("address"))
    for encoder in transaction_codes.codings():
        encoded = ledger.with_keys(encoder)
        masked = encoded.with_outputs(
            encoded.output_rows.withColumn("address", target_or_null)
        )
        spends = materialize(
            hops.get_spends_for_transactions(
                masked, find_downstream_transactions(encoded, target, depth)
            )
        )
        funding_txs = hops.filter_outputs_to(encoded.output_rows, target).select(
            *TX_KEY
        )
        used_codes = funding_txs.union(
            spends.select(F.explode(F.array("tx_hash", "prev_tx")))
        )
        if transaction_codes.is_collision_free(encoder, ledger, used_codes):
            return encoded, spends


def _propagate_taint_shares(spends: DataFrame, target: str, depth: int) -> DataFrame:
    """Return `(tx_hash, share)` after `depth` hops, given all spends of each transaction."""
    is_target = F.col("address").eqNullSafe(target)
    hot_keys = HotKeys.measure(spends, TX_KEY)
    parent_totals = (
        hot_keys.cluster(spends, TX_KEY)
        .groupBy(*TX_KEY, "prev_tx")
        .agg(
            total("value_btc", where=is_target).alias("target_btc"),
            total("value_btc", where=~is_target).alias("other_btc"),
        )
    )
    weights = hot_keys.with_aggregates(
        parent_totals, TX_KEY, spent_btc=F.sum(F.expr("target_btc + other_btc"))
    )
    weights = weights.filter("spent_btc > 0").select(
        *TX_KEY,
        "prev_tx",
        ratio("target_btc", "spent_btc").alias("direct"),
        ratio("other_btc", "spent_btc").alias("weight"),
    )
    with scope(weights.sparkSession) as keep_result, PinnedRows(
        weights, ["prev_tx"]
    ) as edges:
        direct_shares = materialize(
            edges.rows.filter("direct != 0")
            .groupBy(*TX_KEY)
            .agg(F.sum("direct").alias("share"))
        )

        def update_shares(shares: DataFrame) -> DataFrame:
            inherited_shares = edges.join(shares.toDF("prev_tx", "share"))
            return (
                direct_shares.union(
                    inherited_shares.selectExpr("tx_hash", "weight * share")
                )
                .groupBy(*TX_KEY)
                .agg(F.sum("share").alias("share"))
            )

        return keep_result(
            iterate_with_checkpoints(update_shares, direct_shares, depth - 1)
        )


def sum_by_category(tainted: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate the result of `pro_rata` by owner category, defaulting to `untagged`."""
    return (
        tainted.join(get_latest_categories(tags), "address", "left")
        .fillna({"category": "untagged"})
        .groupBy("category")
        .agg(
            F.count("*").alias("address_count"),
            F.sum("tainted_btc").alias("tainted_btc"),
            F.sum("held_btc").alias("held_btc"),
        )
    )


def first_in_first_out(ledger: Ledger, target: str, depth: int) -> DataFrame:
    """Propagate FIFO taint for `depth` hops and return `(tx_hash, n, address, tainted_btc)`.

    Each unit moves from its offset in a transaction's concatenated inputs to the same offset in
    the concatenated outputs (Anderson, Shumailov and Ahmed, 2018). Taint is tracked as intervals
    `[low, high)` within an output. Each unit has one predecessor, so intervals from different hops
    never overlap, and each hop propagates only the previous hop's intervals through the
    transactions that spend them.
    """
    validate_depth(depth)
    ledger = ledger.with_outputs(ledger.output_rows.filter("value_btc > 0"))
    receipts = hops.receipts(ledger, target).select(
        *OUTPOINT_KEY,
        "address",
        F.lit(0).cast(AMOUNT_TYPE).alias("low"),
        F.col("value_btc").alias("high"),
    )
    with scope(receipts.sparkSession) as keep_result:
        intervals_by_hop = [materialize(receipts)]
        for _ in range(depth):
            propagated = _propagate_intervals(ledger, as_prevouts(intervals_by_hop[-1]))
            propagated, row_count = materialize_with_count(
                propagated.filter(~F.col("address").eqNullSafe(target))
            )
            if not row_count:
                break
            intervals_by_hop.append(propagated)
        return keep_result(
            reduce(DataFrame.unionByName, intervals_by_hop)
            .groupBy(*OUTPOINT_KEY, "address")
            .agg(F.expr("sum(high - low)").cast(AMOUNT_TYPE).alias("tainted_btc"))
        )


def _propagate_intervals(ledger: Ledger, intervals: DataFrame) -> DataFrame:
    """Map tainted `intervals` onto the outputs of the transactions that spend them."""
    spends = hops.get_spends_for_transactions(
        ledger, hops.semi_join(ledger.input_rows, intervals, PREVOUT_KEY)
    )
    inputs = materialize(
        _with_start_offset(spends, PREVOUT_KEY).select(*TX_KEY, *PREVOUT_KEY, "start")
    )
    outputs = _with_start_offset(
        hops.semi_join(ledger.output_rows, inputs, TX_KEY), ["n"]
    )
    input_intervals = lookup_join(inputs, intervals, PREVOUT_KEY).selectExpr(
        "tx_hash", "start + low AS low", "start + high AS high"
    )
    return _split_intervals_by_output(input_intervals, outputs)


def _with_start_offset(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a `start` offset: the cumulative value of the preceding rows in the same transaction."""
    with_offsets = with_running_aggregates_skew_aware(
        df, TX_KEY, order_by, sums={"start": F.col("value_btc")}
    )
    return with_offsets.withColumn("start", F.col("start").cast(TOTAL_TYPE))


def _split_intervals_by_output(
    input_intervals: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Convert intervals over a transaction's inputs into intervals within its outputs.

    A sweep line over the sorted endpoints of both avoids comparing every interval with every
    output. The segment between two adjacent endpoints is tainted if an input interval covers it.
    """
    interval_endpoints = input_intervals.selectExpr(
        "tx_hash", "stack(2, low, 1, high, -1) AS (position, opens)"
    )
    output_endpoints = outputs.selectExpr(
        "tx_hash",
        "explode(array(start, start + value_btc)) AS position",
        "struct(start, value_btc, n, address) AS output",
    )
    endpoints = interval_endpoints.unionByName(
        output_endpoints, allowMissingColumns=True
    )
    segments = with_running_aggregates_skew_aware(
        endpoints,
        TX_KEY,
        ["position"],
        sums={"open_stretches": F.col("opens")},
        maxima={"previous": F.col("position"), "within": F.col("output")},
    )
    tainted_segments = segments.filter(
        "open_stretches > 0 AND previous < position AND position <= within.start + within.value_btc"
    )
    return tainted_segments.select(
        *TX_KEY,
        "within.n",
        "within.address",
        F.expr("previous - within.start").cast(AMOUNT_TYPE).alias("low"),
        F.expr("position - within.start").cast(AMOUNT_TYPE).alias("high"),
    )
