"""Sorted text reports. Each is written to a new folder of part files, to be read in name order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.functions.literals import (
    amount_literal,
    pair_literal,
    text_list_literal,
    text_literal,
)


def write_month_counts(
    counts: DataFrame, folder: str, quote_labels: bool = True
) -> None:
    """Write `label<TAB>count` lines, sorted by `month_no`."""
    template = '"%s"\t%d' if quote_labels else "%s\t%d"
    line = F.format_string(template, "month_label", "tx_count")
    # One row per calendar month keeps the report small enough for a single file.
    counts.repartition(1).sortWithinPartitions("month_no").select(line).write.text(
        folder
    )


def format_total_line(name_col: str) -> Column:
    """Format the `name_col` and `total_btc` columns as `('name', total)`."""
    return pair_literal(
        text_literal(F.col(name_col)), amount_literal(F.col("total_btc"))
    )


def write_totals(totals: DataFrame, name_col: str, folder: str) -> None:
    """Write `('name', total)` lines, sorted by total descending, then by name."""
    totals.orderBy(F.desc("total_btc"), name_col).select(
        format_total_line(name_col)
    ).write.text(folder)


def write_source_addresses(donations: DataFrame, folder: str) -> None:
    """Write `(['address', ...], amount)` lines, sorted by donation descending, then by hash."""
    line = pair_literal(
        text_list_literal(F.col("addresses")), amount_literal(F.col("donation_btc"))
    )
    donations.orderBy(F.desc("donation_btc"), "tx_hash").select(line).write.text(folder)
