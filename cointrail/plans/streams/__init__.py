"""Streaming jobs, backfilled by replaying the stored tables in `deliveries` batches.

If `output_dir` is set, a job can resume after the backfill and process new files in its `inbox`.
"""

from pyspark.sql import DataFrame, SparkSession

from cointrail.plans.targets import DONATION_ADDRESS, read_watchlist
from cointrail.sources.scratch import new_scoped_path
from cointrail.sources.tables import read_table
from cointrail.streaming.alerts import SpendAlerts
from cointrail.streaming.balances import AddressBalances
from cointrail.streaming.bursts import PaymentBursts
from cointrail.streaming.completeness import TransactionStatus
from cointrail.streaming.counts import MonthlyCounts, SlidingCounts
from cointrail.streaming.donors import TopDonors
from cointrail.streaming.outputs import OutputLoader
from cointrail.streaming.replay import replay

DEFAULT_DELIVERIES = 2


def stream_monthly_tx_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally update monthly transaction counts as text files arrive."""
    job = MonthlyCounts(spark, output_dir or new_scoped_path(spark))
    return replay(job, data_dir, deliveries, text=True)


def stream_sliding_tx_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Count transactions over a seven-day sliding window and quarantine late records."""
    return replay(
        SlidingCounts(spark, output_dir or new_scoped_path(spark)), data_dir, deliveries
    )


def stream_load_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Ingest outputs into a typed table, deduplicating by outpoint and quarantining bad records."""
    return replay(
        OutputLoader(spark, output_dir or new_scoped_path(spark)), data_dir, deliveries
    )


def stream_complete_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Detect when all of a transaction's declared inputs and outputs have arrived."""
    return replay(
        TransactionStatus(spark, output_dir or new_scoped_path(spark)),
        data_dir,
        deliveries,
    )


def stream_watchlist_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit an alert whenever an output paid to a watchlist address is spent."""
    job = SpendAlerts(
        spark, output_dir or new_scoped_path(spark), read_watchlist(spark, data_dir)
    )
    return replay(job, data_dir, deliveries)


def stream_top_donors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    target: str = DONATION_ADDRESS,
) -> DataFrame:
    """Incrementally update the top ten donors, handling out-of-order outputs and inputs."""
    return replay(
        TopDonors(spark, output_dir or new_scoped_path(spark), target),
        data_dir,
        deliveries,
    )


def stream_address_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally update each address's receipts and balance as outputs and inputs arrive."""
    return replay(
        AddressBalances(spark, output_dir or new_scoped_path(spark)),
        data_dir,
        deliveries,
    )


def stream_payment_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Detect bursts of payments to an address, such as a donation drive, as outputs arrive."""
    transactions = read_table(spark, data_dir, "ledger_tx")
    job = PaymentBursts(spark, output_dir or new_scoped_path(spark), transactions)
    return replay(job, data_dir, deliveries)
