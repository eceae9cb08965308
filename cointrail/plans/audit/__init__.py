"""Completeness and consistency checks on the stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import audit


def reconcile_declared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete transactions by checking declared counts against the stored rows."""
    return audit.find_count_mismatches(open_ledger(spark, data_dir))


def invalid_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs that reference an unknown output, double-spend an output, or predate it."""
    return audit.invalid_spends(open_ledger(spark, data_dir))


def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's fee, flagging fees that cannot be derived from the ledger."""
    return audit.compute_fees(open_ledger(spark, data_dir))


def monthly_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fees by month and report how many transactions have a known fee."""
    return audit.monthly_fees(open_ledger(spark, data_dir))
