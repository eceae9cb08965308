"""Queries on ledger activity over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import activity

TIME_ZONES = ("UTC", "Europe/London", "America/Los_Angeles", "Asia/Kolkata")


def monthly_tx_counts_by_zone(
    spark: SparkSession, data_dir: str, time_zones: Sequence[str] = TIME_ZONES
) -> DataFrame:
    """Count stored transaction rows per month in each time zone, since month boundaries differ."""
    transactions = open_ledger(spark, data_dir).transaction_rows
    return activity.compute_monthly_counts_by_zone(transactions, time_zones)


def daily_tx_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily transaction counts with moving average, running total and growth."""
    return activity.compute_daily_trend(open_ledger(spark, data_dir))


def monthly_tx_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count simple payments, sweeps and batch payouts per month, with subtotals."""
    return activity.count_monthly_tx_shapes(open_ledger(spark, data_dir))


def monthly_value_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's output value into minted coins, change and transferred value."""
    return activity.monthly_value_moved(open_ledger(spark, data_dir))


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each block: timestamp, transactions, output value and time since the prior block."""
    return activity.summarize_blocks(open_ledger(spark, data_dir))
