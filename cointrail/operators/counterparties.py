"""Exact distinct counts of funders and destinations per address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import ADDRESS_KEY, TX_KEY, Ledger
from cointrail.scaling import skew
from cointrail.scaling.skew import lookup_join, tiled_join
from cointrail.sources.scratch import materialize, materialize_with_count


def count_counterparties(ledger: Ledger) -> DataFrame:
    """Return `(address, funder_count, destination_count)`; counts may include the address itself.

    Addresses with no counterparties are omitted. Counts come from distinct sender-receiver pairs.
    Addresses in wide transactions (too many pairs to enumerate) use a skew-aware count instead.
    """
    senders = ledger.senders.select(*TX_KEY, "address").dropna()
    receivers = ledger.receivers.select(*TX_KEY, "address").dropna()
    wide_txs = _find_wide_transactions(ledger)
    if wide_txs is None:
        return _count_pairs(ledger, senders, receivers)
    senders, receivers = sides = materialize(senders), materialize(receivers)
    skewed_addresses = materialize(
        lookup_join(senders.union(receivers), wide_txs, TX_KEY)
        .select("address")
        .distinct()
    )
    regular_counts = _count_pairs(
        ledger, *(lookup_join(df, wide_txs, TX_KEY, "left_anti") for df in sides)
    )
    skewed_senders, skewed_receivers = (
        materialize(lookup_join(df, skewed_addresses, ADDRESS_KEY)) for df in sides
    )
    funder_counts = _count_partners_skew_aware(
        skewed_receivers, senders, "funder_count"
    )
    destination_counts = _count_partners_skew_aware(
        skewed_senders, receivers, "destination_count"
    )
    skewed_counts = funder_counts.join(destination_counts, ADDRESS_KEY, "full").fillna(
        0
    )
    return regular_counts.join(skewed_addresses, ADDRESS_KEY, "left_anti").unionByName(
        skewed_counts
    )


def _find_wide_transactions(ledger: Ledger) -> DataFrame | None:
    """Return transactions with too many input-output pairs for one task, or None if none exist."""
    if not ledger.hot.spenders.overloads_join_with(ledger.hot.creators):
        return None
    input_counts = ledger.input_rows.groupBy(*TX_KEY).agg(F.count("*").alias("inputs"))
    row_counts = (
        ledger.output_rows.groupBy(*TX_KEY)
        .agg(F.count("*").alias("outputs"))
        .join(input_counts, TX_KEY)
    )
    is_wide = F.expr("double(inputs) * outputs") > skew.MATCHES_PER_TASK
    wide_txs, count = materialize_with_count(row_counts.filter(is_wide).select(*TX_KEY))
    return wide_txs if count else None


def _count_pairs(ledger: Ledger, senders: DataFrame, receivers: DataFrame) -> DataFrame:
    pairs = ledger.pair_sides(
        senders.toDF(*TX_KEY, "sender"), receivers.toDF(*TX_KEY, "receiver")
    )
    return (
        pairs.select("sender", "receiver")
        .distinct()
        .unpivot([], ["sender", "receiver"], "role", "address")
        .groupBy("address")
        .agg(
            F.expr("count_if(role = 'receiver') AS funder_count"),
            F.expr("count_if(role = 'sender') AS destination_count"),
        )
    )


def _count_partners_skew_aware(
    address_txs: DataFrame, counterparties: DataFrame, count_col: str
) -> DataFrame:
    """Count distinct counterparties per address without expanding its widest transaction.

    The widest transaction contributes its counterparty count directly. Counterparties from the
    address's other transactions are enumerated and counted only if absent from the widest one.
    """
    counterparties = counterparties.toDF(*TX_KEY, "partner")
    widest_txs = materialize(
        lookup_join(address_txs, counterparties.groupBy(*TX_KEY).count(), TX_KEY)
        .groupBy("address")
        .agg(F.max(F.struct("count", "tx_hash")).alias("widest"))
        .selectExpr("address", "widest.count", "widest.tx_hash AS widest_tx")
    )
    other_txs = (
        lookup_join(address_txs, widest_txs, ADDRESS_KEY)
        .filter("tx_hash != widest_tx")
        .drop("count")
    )
    candidate_pairs = materialize(
        tiled_join(other_txs, counterparties, TX_KEY).drop(*TX_KEY).distinct()
    )
    join_keys = ["widest_tx", "partner"]
    additional_pairs = lookup_join(
        candidate_pairs, counterparties.toDF(*join_keys), join_keys, "left_anti"
    )
    return (
        additional_pairs.selectExpr("address", "1L AS count")
        .union(widest_txs.select("address", "count"))
        .groupBy("address")
        .agg(F.sum("count").alias(count_col))
    )
