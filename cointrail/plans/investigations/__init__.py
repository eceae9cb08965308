"""Supporting records and pro rata attribution for a single donation or ransom address."""

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger_index import open_ledger
from cointrail.operators import campaigns, destinations, funders, hops
from cointrail.plans.targets import DONATION_ADDRESS, RANSOM_ADDRESS


def donation_receipts(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS
) -> DataFrame:
    """List every output that pays the target, the starting point of each trace."""
    return hops.receipts(open_ledger(spark, data_dir), target)


def donation_funding_inputs(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS
) -> DataFrame:
    """List the records behind the donor ranking: each donation paired with each of its inputs."""
    return hops.get_funding_inputs(open_ledger(spark, data_dir), target)


def donation_parent_outputs(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS
) -> DataFrame:
    """List the records behind the source lists: each donation paired with its parents' outputs."""
    return hops.get_parent_outputs(open_ledger(spark, data_dir), target)


def donors_pro_rata(
    spark: SparkSession, data_dir: str, target: str = DONATION_ADDRESS
) -> DataFrame:
    """Attribute donations to funders in proportion to their inputs, without double-counting."""
    return funders.pro_rata(open_ledger(spark, data_dir), target)


def ransom_spending_inputs(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """List each spent output of the target with the transaction that spent it."""
    return hops.get_spending_inputs(open_ledger(spark, data_dir), target)


def ransom_next_outputs(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """List the records behind the downstream flow: each spent output with each next-hop output."""
    pairs = hops.get_next_outputs(open_ledger(spark, data_dir), target)
    return pairs.withColumnRenamed("value_btc", "ransom_btc")


def destinations_pro_rata(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """Attribute the target's spending to its destinations in proportion to what each received."""
    totals = destinations.attribute_pro_rata(open_ledger(spark, data_dir), target)
    return totals.withColumnRenamed("traced_btc", "ransom_btc")


def ransom_payment_sizes(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS, k: int = 3
) -> DataFrame:
    """Infer the ransom demanded over time from each month's most frequent payment amounts."""
    return campaigns.get_top_payment_amounts(open_ledger(spark, data_dir), target, k)


def ransom_lookalike_addresses(
    spark: SparkSession, data_dir: str, target: str = RANSOM_ADDRESS
) -> DataFrame:
    """Find candidate campaign addresses: those paid its typical amounts while it was active."""
    return campaigns.find_lookalike_addresses(open_ledger(spark, data_dir), target)
