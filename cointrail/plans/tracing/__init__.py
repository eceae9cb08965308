"""Multi-hop tracing, taint analysis and detection of patterns that obscure fund flows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import mixing, patterns, taint, tracing
from cointrail.operators.tags import get_latest_categories
from cointrail.plans.targets import DONATION_ADDRESS, RANSOM_ADDRESS, read_watchlist
from cointrail.sources.tables import read_table


def trace_forward_hops(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS, depth: int = 6
) -> DataFrame:
    """List all possible destination addresses of the target's funds within `depth` hops."""
    return tracing.forward(open_ledger(spark, data_dir), target, depth)


def trace_backward_hops(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS, depth: int = 6
) -> DataFrame:
    """List all possible source addresses of the target's funds within `depth` hops."""
    return tracing.backward(open_ledger(spark, data_dir), target, depth)


def ransom_taint_pro_rata(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS, depth: int = 10
) -> DataFrame:
    """Estimate the ransom funds each address received and holds, propagating taint pro rata."""
    return taint.pro_rata(open_ledger(spark, data_dir), target, depth)


def ransom_taint_by_category(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS, depth: int = 10
) -> DataFrame:
    """Aggregate pro rata ransom taint by address category, such as exchange."""
    address_taint = ransom_taint_pro_rata(spark, data_dir, target, depth)
    return taint.sum_by_category(
        address_taint, read_table(spark, data_dir, "address_tags")
    )


def ransom_taint_fifo(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS, depth: int = 6
) -> DataFrame:
    """Trace ransom funds using FIFO attribution, which does not dilute the taint."""
    return taint.first_in_first_out(open_ledger(spark, data_dir), target, depth)


def ransom_paths_to_exchanges(
    spark: SparkSession, data_dir: str, depth: int = 8
) -> DataFrame:
    """Find a shortest path from each ransom address on the watchlist to each exchange address."""
    targets = read_watchlist(spark, data_dir, "ransom")
    categories = get_latest_categories(read_table(spark, data_dir, "address_tags"))
    exchanges = categories.filter("category = 'exchange'")
    paths = tracing.find_shortest_paths(
        open_ledger(spark, data_dir), targets, exchanges, depth
    )
    return paths.withColumnRenamed("address", "exchange_address")


def likely_change_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely change outputs, which gross totals count as payments."""
    return patterns.find_likely_change_outputs(open_ledger(spark, data_dir))


def peel_chains(spark: SparkSession, data_dir: str, min_steps: int = 3) -> DataFrame:
    """Find peel chains, a laundering pattern that splits off a small payment at each hop."""
    return patterns.find_peel_chains(open_ledger(spark, data_dir), min_steps)


def mixing_transactions(
    spark: SparkSession, data_dir: str, min_parties: int = 3
) -> DataFrame:
    """Flag transactions that mix inputs into equal-value outputs, making traces unreliable."""
    return mixing.find_mixing_transactions(open_ledger(spark, data_dir), min_parties)


def link_mixed_inputs_to_outputs(
    spark: SparkSession, data_dir: str, max_fee_btc: Decimal = mixing.MAX_FEE_BTC
) -> DataFrame:
    """Estimate input-to-output links within mixing transactions so that traces can continue."""
    return mixing.link_inputs_to_outputs(open_ledger(spark, data_dir), max_fee_btc)
