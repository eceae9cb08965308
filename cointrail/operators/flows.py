"""Ledger-wide payment flows, with value attributed in proportion to inputs.

Inputs and outputs are pre-aggregated by transaction and party, so the join produces one row per
transaction and sender-receiver pair, regardless of the number of inputs and outputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import ratio
from cointrail.ledger import ADDRESS_KEY, OUTPOINT_KEY, TX_KEY, Ledger
from cointrail.operators.tags import get_latest_categories
from cointrail.sources.scratch import materialize_if_large


def get_payment_pairs(ledger: Ledger) -> DataFrame:
    """Return distinct `(from_address, to_address)` payment pairs, excluding self-transfers."""
    senders = ledger.senders.selectExpr("tx_hash", "address AS from_address").dropna()
    receivers = ledger.receivers.selectExpr("tx_hash", "address AS to_address").dropna()
    pairs = ledger.pair_sides(senders, receivers)
    return pairs.filter("from_address != to_address").drop(*TX_KEY).distinct()


def build_flow_edges(ledger: Ledger) -> DataFrame:
    """Build `(from_address, to_address, flow_btc, tx_count)` edges, keeping self-loops for change."""
    return _sum_flows(
        ledger, _compute_sender_shares(ledger), ["from_address", "to_address"]
    )


def monthly_category_flows(ledger: Ledger, tags: DataFrame) -> DataFrame:
    """Compute monthly flows between address categories, defaulting to `untagged` if unknown."""
    categories = get_latest_categories(tags).selectExpr("address", "category AS party")
    ledger = map_addresses_to_parties(ledger, categories, default="untagged")
    tx_months = ledger.times.transform(dates.with_month).drop("epoch_s")
    sender_shares = ledger.hot.spenders.join(
        _compute_sender_shares(ledger), tx_months, TX_KEY
    )
    return (
        _sum_flows(ledger, sender_shares, ["month", "from_address", "to_address"])
        .withColumnsRenamed(
            {"from_address": "from_category", "to_address": "to_category"}
        )
        .transform(dates.label_months)
    )


def map_addresses_to_parties(
    ledger: Ledger, parties: DataFrame, default: str | None = None
) -> Ledger:
    """Return a ledger with each address replaced by its `party`, or by `default` if unmapped.

    `parties` must have at most one row per address.
    """
    outputs = ledger.hot.addresses.join(
        ledger.output_rows, parties, ADDRESS_KEY, "left"
    )
    party = F.coalesce("party", F.lit(default)).alias("address")
    return ledger.with_outputs(
        materialize_if_large(outputs.select(*OUTPOINT_KEY, "value_btc", party))
    )


def _compute_sender_shares(ledger: Ledger) -> DataFrame:
    senders = ledger.hot.spenders.with_aggregates(
        ledger.senders, TX_KEY, spent_btc=F.sum("debit_btc")
    )
    return senders.filter("spent_btc > 0 AND address IS NOT NULL").select(
        *TX_KEY,
        F.col("address").alias("from_address"),
        ratio("debit_btc", "spent_btc").alias("share")
    )


def _sum_flows(
    ledger: Ledger, sender_shares: DataFrame, group_cols: list[str]
) -> DataFrame:
    receivers = ledger.receivers.dropna(subset="address").withColumnRenamed(
        "address", "to_address"
    )
    return (
        ledger.pair_sides(sender_shares, receivers)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(share * credit_btc) AS flow_btc"),
            F.count("*").alias("tx_count"),
        )
    )
