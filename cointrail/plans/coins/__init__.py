"""Queries on the lifecycle of outputs, from creation to spending."""

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import coins
from cointrail.sources.scratch import new_scoped_path
from cointrail.sources.tables import write_partitions, write_table


def resolve_prevouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every input with the amount and address of the output that it spends."""
    inputs = coins.resolve_inputs(open_ledger(spark, data_dir))
    return write_table(inputs.withColumnRenamed("tx_hash", "spending_tx"), output_dir)


def output_lifetimes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write every output with its creation and spend times, partitioned by month.

    Given a `month` such as `2013-04`, only that partition in `output_dir` is overwritten.
    """
    lifetimes = coins.compute_output_lifetimes(open_ledger(spark, data_dir))
    return write_partitions(
        lifetimes, output_dir or new_scoped_path(spark), "month_label", only=month
    )


def unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all unspent outputs (UTXOs), which forward traces drop."""
    return coins.get_unspent_outputs(open_ledger(spark, data_dir))


def coin_days_destroyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each day's spent value by coin age to distinguish dormant coins from churn."""
    return coins.coin_days_destroyed(open_ledger(spark, data_dir))


def unspent_age_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the UTXO set at each month end and break it down by age."""
    return coins.unspent_age_by_month(open_ledger(spark, data_dir))
