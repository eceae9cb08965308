"""Batch queries that process all watchlist addresses in a single run."""

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import campaigns, destinations, funders, watched
from cointrail.operators.cases import export_cases
from cointrail.plans.targets import read_watchlist
from cointrail.sources.scratch import new_scoped_path
from cointrail.sources.tables import read_table


def watchlist_monthly_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative receipts for each watchlist address."""
    return watched.compute_monthly_receipts(
        open_ledger(spark, data_dir), read_watchlist(spark, data_dir)
    )


def watchlist_top_donors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the top funders of each watchlist address by input value and by donation value."""
    targets = read_watchlist(spark, data_dir)
    return funders.rank_funders_per_target(open_ledger(spark, data_dir), targets, k)


def watchlist_onward_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each watchlist address one hop forward, regardless of its transaction volume."""
    targets = read_watchlist(spark, data_dir)
    return destinations.get_destinations_per_target(
        open_ledger(spark, data_dir), targets
    )


def watchlist_trace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each watchlist address's receipts is covered by one-hop traces."""
    return watched.compute_trace_coverage(
        open_ledger(spark, data_dir), read_watchlist(spark, data_dir)
    )


def watchlist_holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each watchlist address holds outputs before spending them."""
    return watched.compute_holding_times(
        open_ledger(spark, data_dir), read_watchlist(spark, data_dir)
    )


def watchlist_shared_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist addresses that have funders or destinations in common."""
    return watched.find_shared_counterparties(
        open_ledger(spark, data_dir), read_watchlist(spark, data_dir)
    )


def ransom_impact_in_usd(
    spark: SparkSession, data_dir: str, category: str = "ransom"
) -> DataFrame:
    """Sum each ransom case's receipts in USD, using the exchange rate at the time of receipt."""
    cases = read_watchlist(spark, data_dir, category)
    rates = read_table(spark, data_dir, "usd_rates")
    return campaigns.sum_receipts_in_usd(open_ledger(spark, data_dir), cases, rates)


def export_case_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger subset needed to reproduce each case's donor and onward traces."""
    ledger = open_ledger(spark, data_dir)
    cases = read_watchlist(spark, data_dir)
    return export_cases(ledger, cases, output_dir or new_scoped_path(spark))
