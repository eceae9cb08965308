"""Batch analyses of watchlist addresses. `targets` is any DataFrame with an `address` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import TOTAL_TYPE, ratio, total
from cointrail.ledger import OUTPOINT_KEY, PREVOUT_KEY, TX_KEY, Ledger
from cointrail.operators import destinations, funders, hops
from cointrail.scaling.ordering import with_running_aggregates
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize, materialize_if_large


def compute_monthly_receipts(ledger: Ledger, targets: DataFrame) -> DataFrame:
    """Aggregate each target's receipts by month, with a running total."""
    cumulative_window = Window.partitionBy("target").orderBy("month")
    return (
        hops.get_timed_receipts(ledger, targets)
        .transform(dates.with_month)
        .groupBy(F.col("address").alias("target"), "month")
        .agg(
            F.count("*").alias("receipt_count"),
            F.count_distinct(*TX_KEY).alias("tx_count"),
            F.sum("value_btc").alias("received_btc"),
            F.max("value_btc").alias("largest_btc"),
        )
        .withColumn(
            "running_btc",
            F.sum("received_btc").over(cumulative_window).cast(TOTAL_TYPE),
        )
        .transform(dates.label_months)
    )


def compute_trace_coverage(ledger: Ledger, targets: DataFrame) -> DataFrame:
    """Compute the count and value of each target's receipts covered by one-hop traces.

    A receipt traces backward if its transaction spends an existing output, and forward if a
    transaction with outputs spends it. Targets that were never paid get a row of zeros.
    """
    receipts = materialize_if_large(hops.receipts(ledger, targets))
    spends = materialize_if_large(
        hops.get_spends_for_outputs(ledger, receipts.select(*OUTPOINT_KEY))
    )
    funded_txs = _flag_transactions(
        hops.get_spends_for_transactions(ledger, receipts), "backward"
    )
    txs_with_outputs = _flag_transactions(
        hops.semi_join(ledger.output_rows.select(*TX_KEY), spends, TX_KEY), "pays"
    )
    spent = (
        lookup_join(spends, txs_with_outputs, TX_KEY, "left")
        .groupBy(*PREVOUT_KEY)
        .agg(F.count("pays") > 0)
        .toDF(*OUTPOINT_KEY, "forward")
    )
    flagged_receipts = lookup_join(receipts, funded_txs, TX_KEY, "left").join(
        spent, OUTPOINT_KEY, "left"
    )
    coverage = flagged_receipts.groupBy("address").agg(
        F.count("*").alias("receipt_count"),
        total("value_btc").alias("received_btc"),
        *_count_and_sum("backward", F.col("backward")),
        *_count_and_sum("forward", F.col("forward")),
        *_count_and_sum("unspent", F.isnull("forward")),
    )
    target_addresses = targets.select("address").distinct()
    return (
        target_addresses.join(coverage, "address", "left")
        .fillna(0)
        .withColumnRenamed("address", "target")
    )


def compute_holding_times(ledger: Ledger, targets: DataFrame) -> DataFrame:
    """Summarize seconds from receipt to first spend per target: mean, exact median and p90, max."""
    receipts = hops.get_timed_receipts(ledger, targets)
    spends = hops.get_spends_for_outputs(
        ledger, receipts.withColumnRenamed("epoch_s", "created_s")
    )
    histogram = materialize(
        hops.join_tx_times(ledger, spends)
        .groupBy(F.col("address").alias("target"), *PREVOUT_KEY)
        .agg(F.expr("greatest(min(epoch_s - created_s), 0) AS held_s"))
        .groupBy("target", "held_s")
        .agg(F.count("*").alias("coin_count"))
    )
    cumulative_counts = with_running_aggregates(
        histogram, ["target"], ["held_s"], sums={"quicker": F.col("coin_count")}
    )
    spent_counts = histogram.groupBy("target").agg(
        F.sum("coin_count").alias("spent_count")
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.expr(
            f"(quicker + coin_count) * 100 >= spent_count * {percent}"
        )
        return F.min(F.when(reaches_percentile, F.col("held_s")))

    total_held_seconds = F.sum(
        F.col("held_s").cast("decimal(10,0)") * F.col("coin_count")
    )
    return (
        lookup_join(cumulative_counts, spent_counts, ["target"])
        .groupBy("target", "spent_count")
        .agg(
            ratio(total_held_seconds, "spent_count").alias("mean_s"),
            percentile(50).alias("median_s"),
            percentile(90).alias("p90_s"),
            F.max("held_s").alias("longest_s"),
        )
    )


def find_shared_counterparties(ledger: Ledger, targets: DataFrame) -> DataFrame:
    """Find target pairs with shared `funders` or `destinations`, and their Jaccard similarity.

    Counterparties are first counted by the set of targets they transact with. Set size is bounded
    by the watchlist, and pairs are generated once per distinct set rather than per counterparty.
    """
    traces_by_side = {
        "funders": funders.gross_totals,
        "destinations": destinations.gross_totals,
    }
    funder_edges, destination_edges = (
        trace(ledger, targets).select(F.lit(side).alias("side"), "target", "address")
        for side, trace in traces_by_side.items()
    )
    target_set_counts = (
        funder_edges.union(destination_edges)
        .filter("address != target")
        .groupBy("side", "address")
        .agg(F.sort_array(F.collect_list("target")).alias("targets"))
        .groupBy("side", "targets")
        .count()
    )
    overlaps = (
        target_set_counts.withColumn("target_a", F.explode("targets"))
        .withColumn("target_b", F.explode("targets"))
        .filter("target_a <= target_b")
        .groupBy("side", "target_a", "target_b")
        .agg(F.sum("count").alias("shared_count"))
    )

    def count_unshared(target_col: str) -> Column:
        # A target's largest overlap is with itself and equals its total counterparty count.
        counterparty_count = F.max("shared_count").over(
            Window.partitionBy("side", target_col)
        )
        return counterparty_count - F.col("shared_count")

    return (
        overlaps.withColumns(
            {"only_a": count_unshared("target_a"), "only_b": count_unshared("target_b")}
        )
        .filter("target_a < target_b")
        .withColumn(
            "jaccard", F.expr("shared_count / (shared_count + only_a + only_b)")
        )
    )


def _flag_transactions(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select(*TX_KEY).distinct().withColumn(flag_col, F.lit(True))


def _count_and_sum(prefix: str, condition: Column) -> list[Column]:
    return [
        F.count_if(condition).alias(f"{prefix}_count"),
        total("value_btc", condition).alias(f"{prefix}_btc"),
    ]
