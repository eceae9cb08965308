"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import similarity, sketches
from cointrail.sources.tables import write_table


def approx_receiving_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct receiving addresses by month, year and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_address_sketches(
        open_ledger(spark, data_dir)
    )
    return sketches.estimate_addresses_by_period(
        write_table(monthly_sketches, output_dir)
    )


def approx_downstream_reach(
    spark: SparkSession, data_dir: str, depth: int = 4
) -> DataFrame:
    """Estimate for every transaction how many addresses a forward trace would reach."""
    return sketches.estimate_downstream_reach(open_ledger(spark, data_dir), depth)


def approx_output_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate output value quantiles for each month."""
    return sketches.estimate_monthly_value_quantiles(open_ledger(spark, data_dir))


def approx_busiest_addresses(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find heavy-hitter addresses by share of all outputs, as watchlist candidates."""
    return sketches.find_heavy_hitter_addresses(
        open_ledger(spark, data_dir).output_rows, one_in
    )


def approx_similar_funder_sets(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.8, min_funders: int = 5
) -> DataFrame:
    """Find address pairs whose funder sets have high Jaccard similarity."""
    return similarity.find_similar_funder_sets(
        open_ledger(spark, data_dir), min_jaccard, min_funders
    )
