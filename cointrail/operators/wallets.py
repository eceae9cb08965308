"""Wallets: address clusters based on the common-input-ownership heuristic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import total
from cointrail.ledger import ADDRESS_KEY, TX_KEY, Ledger
from cointrail.operators import flows, funders, hops
from cointrail.scaling.components import connected_components
from cointrail.scaling.ordering import top_k
from cointrail.scaling.skew import HotKeys, lookup_join
from cointrail.sources.scratch import materialize, materialize_if_large


def address_wallets(ledger: Ledger) -> DataFrame:
    """Return `(address, wallet_id, wallet_size)` for every address.

    A wallet's ID is its minimum address. Each sender is linked only to the minimum sender address
    in its transaction, which gives the same connected components as linking every pair.
    """
    senders = ledger.senders.select(*TX_KEY, "address").dropna()
    edges = ledger.hot.spenders.with_aggregates(senders, TX_KEY, a=F.min("address"))
    components = connected_components(edges.selectExpr("a", "address AS b"))
    return assign_group_ids(ledger, components, "wallet")


def assign_group_ids(ledger: Ledger, members: DataFrame, prefix: str) -> DataFrame:
    """Assign every address the `<prefix>_id` (minimum address) and `<prefix>_size` of its group.

    `members` maps addresses to arbitrary group labels. Unlisted addresses form singleton groups.
    """
    members = members.toDF("address", "group")
    groups = members.groupBy("group").agg(
        F.min("address").alias("id"), F.count("*").alias("size")
    )
    assignments = HotKeys.measure(members, ["group"]).join(members, groups, ["group"])
    return ledger.addresses.join(assignments, ADDRESS_KEY, "left").selectExpr(
        "address",
        f"coalesce(id, address) AS {prefix}_id",
        f"coalesce(size, 1) AS {prefix}_size",
    )


def rank_funding_wallets(
    ledger: Ledger, wallets: DataFrame, target: str, k: int = 10
) -> DataFrame:
    """Return the top `k` wallets by amount paid to the target, counting each payment once."""
    donations = materialize_if_large(funders.get_donations(ledger, target))
    # All senders of a transaction share a wallet, so any one of them identifies it.
    senders = (
        hops.get_spends_for_transactions(ledger, donations)
        .groupBy(*TX_KEY)
        .agg(F.min("address").alias("address"))
    )
    totals = (
        donations.join(senders, TX_KEY)
        .groupBy("address")
        .agg(F.count("*").alias("tx_count"), total("donation_btc").alias("donated_btc"))
        .join(wallets, ADDRESS_KEY)
        .groupBy("wallet_id", "wallet_size")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            total("donated_btc").alias("donated_btc"),
        )
    )
    return top_k(totals, [F.desc("donated_btc"), "wallet_id"], k)


def compute_revenue(
    ledger: Ledger, wallets: DataFrame, known_addresses: DataFrame
) -> DataFrame:
    """Compute revenue for wallets containing `known_addresses`, excluding self-payments."""
    known_addresses = (
        known_addresses.select("address").distinct().withColumn("is_known", F.lit(True))
    )
    wallet_ids = (
        wallets.join(known_addresses, ADDRESS_KEY).select("wallet_id").distinct()
    )
    members = materialize(
        lookup_join(wallets, wallet_ids, ["wallet_id"]).join(
            known_addresses, ADDRESS_KEY, "left"
        )
    )
    receipts = materialize_if_large(
        ledger.hot.addresses.join(ledger.output_rows, members, ADDRESS_KEY).distinct()
    )
    outgoing_txs = (
        hops.get_spends_for_outputs(ledger, receipts)
        .select("wallet_id", *TX_KEY)
        .distinct()
    )
    payments = (
        receipts.groupBy("wallet_id", *TX_KEY)
        .agg(
            F.count("*").alias("payment_count"),
            total("value_btc").alias("revenue_btc"),
            total("value_btc", where=F.col("is_known")).alias("known_revenue_btc"),
        )
        .join(outgoing_txs, ["wallet_id", *TX_KEY], "left_anti")
        .groupBy("wallet_id")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("revenue_btc").alias("revenue_btc"),
            total("known_revenue_btc").alias("known_revenue_btc"),
        )
    )
    return (
        members.groupBy("wallet_id", "wallet_size")
        .agg(F.count("is_known").alias("known_count"))
        .join(payments, "wallet_id", "left")
        .fillna(0)
    )


def build_wallet_flow_edges(ledger: Ledger, wallets: DataFrame) -> DataFrame:
    """Return `(from_wallet, to_wallet, flow_btc, tx_count)` edges between different wallets."""
    address_to_wallet = wallets.selectExpr("address", "wallet_id AS party")
    return (
        flows.build_flow_edges(
            flows.map_addresses_to_parties(ledger, address_to_wallet)
        )
        .filter("from_address != to_address")
        .withColumnsRenamed({"from_address": "from_wallet", "to_address": "to_wallet"})
    )
