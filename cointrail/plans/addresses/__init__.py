"""Metrics for every address in the stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import addresses
from cointrail.sources.tables import write_table


def address_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every address's receipts, balance, active period, funders and destinations."""
    return write_table(
        addresses.build_address_profiles(open_ledger(spark, data_dir)), output_dir
    )


def address_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement per address with each transaction's credit, debit and running balance."""
    return addresses.build_address_statements(open_ledger(spark, data_dir))


def monthly_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly counts of receiving, sending and first-seen addresses."""
    return addresses.count_monthly_active_addresses(open_ledger(spark, data_dir))


def address_reuse_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into cohorts by first receipt month and measure reuse in later months."""
    return addresses.compute_reuse_cohorts(open_ledger(spark, data_dir))


def monthly_top_receivers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank each month's top addresses by amount received, with their previous month's rank."""
    return addresses.monthly_top_receivers(open_ledger(spark, data_dir), k)


def balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration of unspent balances by address percentile."""
    return addresses.balance_concentration(open_ledger(spark, data_dir))
