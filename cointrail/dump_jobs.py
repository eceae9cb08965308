"""Batch jobs that build reports and tables directly from raw dump files.

The dumps are not deduplicated, and malformed lines are skipped. No job writes to a directory that
already exists.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger import Ledger
from cointrail.operators import activity, destinations, funders
from cointrail.sources import text_reports
from cointrail.sources.dumps import (
    INPUT_DUMP,
    OUTPUT_DUMP,
    TRANSACTION_DUMP,
    DumpFormat,
    read_lines,
)
from cointrail.sources.files import SharedPath
from cointrail.sources.scratch import materialize
from cointrail.sources.tables import write_table

Paths = str | Sequence[str]


def read_dump_ledger(
    spark: SparkSession, output_paths: Paths, input_paths: Paths
) -> Ledger:
    """Build a ledger from output and input dump lines with valid numbers, keeping empty strings."""
    outputs = OUTPUT_DUMP.parse(read_lines(spark, output_paths), keep_empty_text=True)
    inputs = INPUT_DUMP.parse(read_lines(spark, input_paths), keep_empty_text=True)
    return Ledger.of(outputs=outputs, inputs=inputs.filter("prev_n IS NOT NULL"))


def write_monthly_report(
    spark: SparkSession,
    paths: Paths,
    output_dir: str,
    time_zone: str = "UTC",
    named: bool = False,
    quote_labels: bool = True,
) -> DataFrame:
    """Count a transaction dump's lines per month, write the report and return the counts."""
    SharedPath(spark, output_dir).require_absent()
    transactions = TRANSACTION_DUMP.parse(read_lines(spark, paths))
    counts = materialize(
        activity.compute_monthly_counts(transactions, time_zone, named)
    )
    text_reports.write_month_counts(counts, output_dir, quote_labels)
    return counts


def write_source_address_report(
    ledger: Ledger, target: str, output_dir: str
) -> DataFrame:
    """Write to `sorted` and return the addresses paid by each donation's parent transactions."""
    report_dir = f"{output_dir}/sorted"
    SharedPath(ledger.output_rows.sparkSession, report_dir).require_absent()
    donations = materialize(funders.collect_source_addresses(ledger, target))
    text_reports.write_source_addresses(donations, report_dir)
    return donations


@dataclass(frozen=True)
class OnwardFlow:
    """One `(receipt_count, total_btc)` row, and an `(address, total_btc)` row per destination."""

    receipts: DataFrame
    destinations: DataFrame


def write_onward_flow_report(
    ledger: Ledger, target: str, output_dir: str
) -> OnwardFlow:
    """Write what a target received to `totalbtc`, and where it went to `sorted addresses`."""
    total_dir = f"{output_dir}/totalbtc"
    address_dir = f"{output_dir}/sorted addresses"
    for report_dir in (total_dir, address_dir):
        SharedPath(ledger.output_rows.sparkSession, report_dir).require_absent()
    receipts = destinations.Receipts.stored(ledger, target)
    flow = OnwardFlow(
        destinations.compute_receipt_totals(ledger, receipts),
        materialize(destinations.gross_totals(ledger, receipts).drop("target")),
    )
    text_reports.write_totals(
        destinations.to_labelled_total(flow.receipts), "label", total_dir
    )
    text_reports.write_totals(flow.destinations, "address", address_dir)
    return flow


def load(
    spark: SparkSession, dump: DumpFormat, paths: Paths, output_dir: str | None
) -> DataFrame:
    """Parse a dump once into a typed Parquet table, and return it as a DataFrame."""
    return write_table(
        dump.parse(read_lines(spark, paths)).drop("arrived_at"), output_dir
    )


def quarantine(
    spark: SparkSession, paths: Mapping[DumpFormat, Paths], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the tables `lines` (rejected lines) and `counts` (per dump and reason)."""
    rejected_dfs = (
        dump.rejected(read_lines(spark, files)) for dump, files in paths.items()
    )
    lines = write_table(reduce(DataFrame.union, rejected_dfs), f"{output_dir}/lines")
    counts = (
        lines.groupBy("dump_name", "reason")
        .count()
        .withColumnRenamed("count", "line_count")
    )
    return lines, write_table(counts, f"{output_dir}/counts")
