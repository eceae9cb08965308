"""Core reports built from the raw dumps: monthly counts, donors and ransom flows."""

from pyspark.sql import DataFrame, SparkSession

from cointrail import dump_jobs
from cointrail.ledger import Ledger
from cointrail.operators import destinations, funders
from cointrail.plans.targets import DONATION_ADDRESS, RANSOM_ADDRESS
from cointrail.sources.scratch import new_scoped_path
from cointrail.sources.tables import table_path


def monthly_tx_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Count transactions per calendar month and write a tab-separated report."""
    dump_path = table_path(data_dir, "dump_tx")
    report_dir = output_dir or new_scoped_path(spark)
    return dump_jobs.write_monthly_report(spark, dump_path, report_dir, time_zone).drop(
        "month_no"
    )


def monthly_tx_counts_named(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Write monthly transaction counts in date order, with month labels like `2009 Jan`."""
    dump_path = table_path(data_dir, "dump_tx")
    report_dir = output_dir or new_scoped_path(spark)
    return dump_jobs.write_monthly_report(
        spark, dump_path, report_dir, time_zone, named=True
    )


def top_donors_by_input_value(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS, k: int = 10
) -> DataFrame:
    """Rank addresses by their total input value in transactions that pay the target."""
    return funders.rank_funders(
        _load_dump_ledger(spark, data_dir), target, "input_value", k
    )


def top_donors_by_donation_value(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS, k: int = 10
) -> DataFrame:
    """Rank funding addresses by the value of the donations they contributed to."""
    return funders.rank_funders(
        _load_dump_ledger(spark, data_dir), target, "donation_value", k
    )


def donation_source_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DONATION_ADDRESS,
) -> DataFrame:
    """List the output addresses of each donation's parent transactions, largest first."""
    report_dir = output_dir or new_scoped_path(spark)
    return dump_jobs.write_source_address_report(
        _load_dump_ledger(spark, data_dir), target, report_dir
    )


def donation_source_address_counts(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS
) -> DataFrame:
    """Return source addresses as rows with counts, which scales to transactions of any size."""
    return funders.count_source_addresses(_load_dump_ledger(spark, data_dir), target)


def ransom_onward_destinations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = RANSOM_ADDRESS,
) -> DataFrame:
    """Write a report of the target's receipts and next-hop destination addresses."""
    report_dir = output_dir or new_scoped_path(spark)
    return dump_jobs.write_onward_flow_report(
        _load_dump_ledger(spark, data_dir), target, report_dir
    ).destinations


def ransom_flow_summary(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """Return the target's receipt count, total received and destination count."""
    return destinations.summarize_flow(_load_dump_ledger(spark, data_dir), target)


def address_receipt_count(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """Count the outputs that pay the target, without tracing them."""
    return destinations.compute_receipt_totals(
        _load_dump_ledger(spark, data_dir), target
    ).select("receipt_count")


def address_total_received(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """Sum the target's receipts, spent or unspent. The result is empty if there are none."""
    return destinations.to_labelled_total(
        destinations.compute_receipt_totals(_load_dump_ledger(spark, data_dir), target)
    )


def onward_destination_count(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """Count the target's distinct next-hop destination addresses."""
    return destinations.destination_count(_load_dump_ledger(spark, data_dir), target)


def _load_dump_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    outputs_path, inputs_path = (
        table_path(data_dir, name) for name in ("dump_vout", "dump_vin")
    )
    return dump_jobs.read_dump_ledger(spark, outputs_path, inputs_path)
