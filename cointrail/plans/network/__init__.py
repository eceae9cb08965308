"""Address graph analytics: value flows, wallet clustering, PageRank and community detection."""

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import flows, network, rings, wallets
from cointrail.plans.targets import DONATION_ADDRESS, read_watchlist
from cointrail.sources.tables import read_table, write_table


def address_flow_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the address-level payment graph, attributing value to inputs pro rata."""
    return write_table(flows.build_flow_edges(open_ledger(spark, data_dir)), output_dir)


def monthly_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly value flows between address categories, such as ransom to exchange."""
    tags = read_table(spark, data_dir, "address_tags")
    return flows.monthly_category_flows(open_ledger(spark, data_dir), tags)


def address_wallets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the address-to-wallet mapping, using the common-input-ownership heuristic."""
    return write_table(
        wallets.address_wallets(open_ledger(spark, data_dir)), output_dir
    )


def top_donor_wallets(
    spark: SparkSession,
    data_dir: str,
    target: str = DONATION_ADDRESS,
    k: int = 10,
    wallet_dir: str | None = None,
) -> DataFrame:
    """Rank the largest donors by wallet instead of by address, counting every donation once."""
    wallet_mapping = _load_or_build_wallets(spark, data_dir, wallet_dir)
    return wallets.rank_funding_wallets(
        open_ledger(spark, data_dir), wallet_mapping, target, k
    )


def ransom_wallet_revenue(
    spark: SparkSession,
    data_dir: str,
    category: str = "ransom",
    wallet_dir: str | None = None,
) -> DataFrame:
    """Estimate each ransom operator's total revenue by expanding known addresses to wallets."""
    wallet_mapping = _load_or_build_wallets(spark, data_dir, wallet_dir)
    watchlist = read_watchlist(spark, data_dir, category)
    return wallets.compute_revenue(
        open_ledger(spark, data_dir), wallet_mapping, watchlist
    )


def wallet_flow_edges(
    spark: SparkSession, data_dir: str, wallet_dir: str | None = None
) -> DataFrame:
    """Build the wallet-level payment graph, excluding transfers within a wallet."""
    wallet_mapping = _load_or_build_wallets(spark, data_dir, wallet_dir)
    return wallets.build_wallet_flow_edges(open_ledger(spark, data_dir), wallet_mapping)


def address_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute PageRank for every address in the payment graph to identify hubs."""
    return network.compute_pagerank(open_ledger(spark, data_dir), iterations)


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected addresses in the payment graph."""
    return network.detect_communities(open_ledger(spark, data_dir))


def payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all three-address payment cycles, an indicator of wash trading."""
    return rings.payment_rings(open_ledger(spark, data_dir))


def _load_or_build_wallets(
    spark: SparkSession, data_dir: str, wallet_dir: str | None
) -> DataFrame:
    """Read the `address_wallets` output from `wallet_dir`, or compute it if no path is given."""
    return (
        spark.read.parquet(wallet_dir)
        if wallet_dir
        else address_wallets(spark, data_dir)
    )
