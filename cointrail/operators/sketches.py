"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import AMOUNT_TYPE, from_units, to_units
from cointrail.ledger import TX_KEY, Ledger
from cointrail.scaling.skew import PinnedRows
from cointrail.scaling.traversal import iterate_with_checkpoints
from cointrail.sources.scratch import materialize, scope

# HyperLogLog precision (log2 of the bucket count): standard errors of about 0.8% and 3%.
MONTH_SKETCH_BITS = 14
REACH_SKETCH_BITS = 10

# A KLL sketch of this size has a rank error below 0.0002 with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# Per-partition sketches are merged in this many groups before the final merge, so that no
# task has to read one from every partition.
MERGE_GROUPS = 64


def build_monthly_address_sketches(ledger: Ledger) -> DataFrame:
    """Return `(month_label, output_count, sketch)`, with an HLL sketch of receiving addresses."""
    return (
        ledger.timed_outputs.filter("address IS NOT NULL")
        .transform(dates.with_month)
        .groupBy("month")
        .agg(F.count("*").alias("output_count"), _address_sketch(MONTH_SKETCH_BITS))
        .transform(dates.label_months)
    )


def estimate_addresses_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up the sketches to estimate distinct receiving addresses by month, year and `all`."""
    periods = F.expr("explode(array(month_label, left(month_label, 4), 'all'))")
    return (
        monthly_sketches.withColumn("period_label", periods)
        .groupBy("period_label")
        .agg(
            F.sum("output_count").alias("output_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("address_estimate"),
        )
    )


def estimate_downstream_reach(ledger: Ledger, depth: int) -> DataFrame:
    """Estimate the distinct addresses paid within `depth` hops downstream of each transaction.

    All transactions are processed together: in each iteration, a transaction merges the sketches of
    those that spend from it (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    base_sketches = materialize(
        ledger.output_rows.groupBy(*TX_KEY).agg(_address_sketch(REACH_SKETCH_BITS))
    )
    with scope(base_sketches.sparkSession) as persist_result, PinnedRows(
        ledger.links, TX_KEY
    ) as links:

        def propagate_sketches(reach: DataFrame) -> DataFrame:
            downstream_sketches = links.join(reach).select("prev_tx", "sketch")
            return (
                base_sketches.union(downstream_sketches)
                .groupBy(*TX_KEY)
                .agg(F.hll_union_agg("sketch").alias("sketch"))
            )

        reach = iterate_with_checkpoints(propagate_sketches, base_sketches, depth)
        return persist_result(
            reach.select(
                *TX_KEY, F.hll_sketch_estimate("sketch").alias("reach_estimate")
            )
        )


def estimate_monthly_value_quantiles(
    ledger: Ledger, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return each month's output count and approximate value percentiles as `p<percent>_btc`.

    Each percentile is an actual output amount. Amounts are sketched as integer units, since a
    double cannot hold all 16 digits.
    """
    units = to_units("value_btc").cast("bigint")
    sketches = (
        ledger.timed_outputs.transform(dates.with_month)
        .transform(_with_merge_group)
        .groupBy("month", "merge_group")
        .agg(F.kll_sketch_agg_bigint(units, QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("month")
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )

    def estimate_percentile(percent: int) -> Column:
        amount = from_units(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100))
        )
        return amount.cast(AMOUNT_TYPE).alias(f"p{percent}_btc")

    output_count = F.kll_sketch_get_n_bigint("sketch").alias("output_count")
    return sketches.select(
        "month", output_count, *map(estimate_percentile, percents)
    ).transform(dates.label_months)


def find_heavy_hitter_addresses(
    outputs: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return `(address, receipt_estimate)` for addresses in at least `1 / inverse_support` of rows.

    Addresses with under half that share are never reported. The frequent-items sketch tracks
    enough addresses to keep the count error below an eighth of that share, regardless of row order.
    """
    max_items_tracked = 24 * inverse_support
    top_k = 2 * inverse_support
    sketch = (
        outputs.filter("address IS NOT NULL")
        .select("address")
        .transform(_with_merge_group)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate(address, {max_items_tracked}) AS sketch"),
        )
        # Without a grouping key, `approx_top_k_combine` fails on an empty partition.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        sketch.selectExpr(
            "row_count", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") * inverse_support >= F.col("row_count") * 0.75)
        .selectExpr("item AS address", "count AS receipt_estimate")
    )


def _address_sketch(precision_bits: int) -> Column:
    # Hash the addresses first, because the sketch ignores empty strings.
    address_hash = F.when(F.isnotnull("address"), F.xxhash64("address"))
    return F.hll_sketch_agg(address_hash, precision_bits).alias("sketch")


def _with_merge_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
