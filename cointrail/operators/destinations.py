"""One-hop forward tracing: an address's receipts and the destinations of its spends.

The gross metric attributes each spent output in full to every output of the spending transaction
and counts duplicate rows, so totals can exceed the receipts. Each step is aggregated to one row
per key before the next join. Use `attribute_pro_rata` for attribution that conserves value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import ratio, total
from cointrail.ledger import OUTPOINT_KEY, PREVOUT_KEY, TX_KEY, Ledger, as_prevouts
from cointrail.operators import hops
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize, materialize_if_large


@dataclass(frozen=True)
class Receipts:
    """Materialized output rows paying a target. Pass in place of the target to avoid rescanning."""

    rows: DataFrame

    @classmethod
    def stored(cls, ledger: Ledger, target: str) -> "Receipts":
        return cls(materialize(hops.filter_outputs_to(ledger.output_rows, target)))


def compute_receipt_totals(ledger: Ledger, target: str | Receipts) -> DataFrame:
    """Return one row with the target's `receipt_count` and `total_btc` (null if no receipts)."""
    return _get_target_outputs(ledger, target).agg(
        F.count("*").alias("receipt_count"), F.sum("value_btc").alias("total_btc")
    )


def to_labelled_total(receipt_totals: DataFrame) -> DataFrame:
    """Format `compute_receipt_totals` output as `('totalbtc', total_btc)`; empty if no receipts."""
    return receipt_totals.filter("receipt_count > 0").select(
        F.lit("totalbtc").alias("label"), "total_btc"
    )


def gross_totals(ledger: Ledger, targets: hops.Targets | Receipts) -> DataFrame:
    """Return `(target, address, total_btc)` for each recipient of a target's spending transactions."""
    return (
        _get_onward_outputs(ledger, targets)
        .groupBy("target", "address")
        .agg(total("spent_btc").alias("total_btc"))
    )


def destination_count(ledger: Ledger, target: str | Receipts) -> DataFrame:
    """Return one row with the exact count of distinct addresses in `gross_totals`."""
    outputs = _get_onward_outputs(ledger, target)
    return outputs.agg(F.count_distinct("address").alias("destination_count"))


def summarize_flow(ledger: Ledger, target: str) -> DataFrame:
    """Combine `compute_receipt_totals` and `destination_count` into one row."""
    receipts = Receipts.stored(ledger, target)
    count = destination_count(ledger, receipts).scalar()
    return compute_receipt_totals(ledger, receipts).withColumn(
        "destination_count", count
    )


def get_destinations_per_target(ledger: Ledger, targets: DataFrame) -> DataFrame:
    """Return `gross_totals` with a `tx_count` per pair and a `destination_count` per target."""
    totals = materialize_if_large(
        _get_onward_outputs(ledger, targets)
        .groupBy("target", "address")
        .agg(
            total("spent_btc").alias("total_btc"),
            F.count_distinct(*TX_KEY).alias("tx_count"),
        )
    )
    counts = totals.groupBy("target").agg(F.count("*").alias("destination_count"))
    return lookup_join(totals, counts, ["target"])


def attribute_pro_rata(ledger: Ledger, target: str) -> DataFrame:
    """Return `(address, received_btc, traced_btc, tx_count)` for the target's destinations.

    `traced_btc` weights each output by the target's share of the transaction's total input value.
    """
    target_spends = hops.get_spends_for_outputs(ledger, hops.receipts(ledger, target))
    input_totals = (
        hops.get_spends_for_transactions(ledger, target_spends)
        .groupBy(*TX_KEY)
        .agg(
            total("value_btc", where=F.col("address") == target).alias("target_btc"),
            F.sum("value_btc").alias("spent_btc"),
        )
        .filter("spent_btc > 0")
    )
    return (
        lookup_join(
            ledger.output_rows.filter("address IS NOT NULL"), input_totals, TX_KEY
        )
        .distinct()
        .groupBy("address")
        .agg(
            F.sum("value_btc").alias("received_btc"),
            F.sum(F.col("value_btc") * ratio("target_btc", "spent_btc")).alias(
                "traced_btc"
            ),
            F.count_distinct(*TX_KEY).alias("tx_count"),
        )
    )


def _get_target_outputs(ledger: Ledger, targets: hops.Targets | Receipts) -> DataFrame:
    if isinstance(targets, Receipts):
        return targets.rows
    return hops.filter_outputs_to(ledger.output_rows, targets)


def _get_onward_outputs(ledger: Ledger, targets: hops.Targets | Receipts) -> DataFrame:
    """Return the output rows of transactions that spend from a target, excluding null addresses.

    Each row includes the `target` and the amount the transaction spends from it (`spent_btc`).
    """
    target_outputs = (
        _get_target_outputs(ledger, targets)
        .groupBy(F.col("address").alias("target"), *OUTPOINT_KEY)
        .agg(F.sum("value_btc").alias("spent_btc"))
    )
    spend_totals = (
        lookup_join(ledger.input_rows, as_prevouts(target_outputs), PREVOUT_KEY)
        .groupBy("target", *TX_KEY)
        .agg(total("spent_btc").alias("spent_btc"))
    )
    return lookup_join(
        ledger.output_rows.filter("address IS NOT NULL"), spend_totals, TX_KEY
    )
