"""Behavioural features of transactions and addresses, independent of their identifier strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import TOTAL_TYPE, ratio
from cointrail.functions.dates import SECONDS_PER_DAY
from cointrail.ledger import ADDRESS_KEY, PREVOUT_KEY, TX_KEY, Ledger, as_prevouts
from cointrail.operators import coins
from cointrail.scaling.skew import HotKeys
from cointrail.sources.scratch import materialize

MISSING_VALUE = -1.0


def compute_transaction_metrics(ledger: Ledger) -> DataFrame:
    """Compute input and output counts, value, fee and coin age for each transaction with outputs.

    `fee_btc` is null unless all declared inputs and outputs are present. `input_age_s` is the age
    of the oldest coin spent.
    """
    hot_keys = ledger.hot
    outputs_with_time = hot_keys.creators.join(
        ledger.outputs, ledger.times, TX_KEY, "left"
    )
    resolved_inputs = hot_keys.prevouts.join(
        ledger.claims, as_prevouts(outputs_with_time), PREVOUT_KEY
    )
    input_stats = resolved_inputs.groupBy(*TX_KEY).agg(
        F.count("*").alias("input_count"),
        F.sum("value_btc").alias("input_btc"),
        F.min("epoch_s").alias("oldest_input_s"),
    )
    output_stats = ledger.outputs.groupBy(*TX_KEY).agg(
        F.count("*").alias("output_count"),
        F.sum("value_btc").alias("output_btc"),
        F.min("value_btc").alias("smallest_btc"),
    )
    is_complete = "input_count = in_count AND output_count = out_count"
    return (
        output_stats.join(input_stats, TX_KEY, "left")
        .join(ledger.transactions, TX_KEY, "left")
        .selectExpr(
            "tx_hash",
            "coalesce(input_count, 0) AS input_count",
            "output_count",
            "output_btc",
            "smallest_btc",
            f"if({is_complete}, cast(input_btc - output_btc AS {TOTAL_TYPE}), NULL) AS fee_btc",
            "epoch_s - oldest_input_s AS input_age_s",
        )
    )


def build_address_features(ledger: Ledger) -> DataFrame:
    """Return one row per address with a double per feature, filling nulls with `MISSING_VALUE`."""
    hot_keys = ledger.hot
    metrics = materialize(compute_transaction_metrics(ledger))
    outputs = coins.compute_output_lifetimes(ledger).filter("address IS NOT NULL")
    outputs = hot_keys.creators.join(
        outputs, _prefix_columns(metrics, "tx_hash", "paid"), TX_KEY
    )
    # Unspent outputs join to their own transaction to avoid skew from null join keys.
    outputs = hot_keys.transactions.join(
        outputs.withColumn("next_tx", F.coalesce("spending_tx", "tx_hash")),
        _prefix_columns(metrics, "next_tx", "next"),
        ["next_tx"],
        "left",
    )
    value_bucket = F.round("value_btc", 2).alias("size_btc")
    bucket_counts = ledger.outputs.groupBy(value_bucket).agg(
        F.count("*").alias("size_count")
    )
    hot_buckets = HotKeys.measure(ledger.output_rows.select(value_bucket), ["size_btc"])
    outputs = hot_buckets.join(
        outputs.select("*", value_bucket), bucket_counts, ["size_btc"]
    )
    features = (
        expr.cast("double").alias(name) for name, expr in _address_aggregates().items()
    )
    return outputs.groupBy(*ADDRESS_KEY).agg(*features).fillna(MISSING_VALUE)


def _address_aggregates() -> dict[str, Column]:
    value = F.col("value_btc")
    is_spent = F.isnotnull("spending_tx")
    aggregates = {
        "receipt_count": F.count("*"),
        "received_btc": F.sum(value),
        "least_btc": F.min(value),
        "mean_btc": F.avg(value),
        "largest_btc": F.max(value),
        "mean_index": F.avg("n"),
        "distance_from_tenths": F.avg(F.abs(value - F.round(value, 1))),
        "short_amount_share": F.avg((value == F.round(value, 4)).cast("int")),
        "size_popularity": F.avg("size_count"),
        "spent_share": ratio(F.count("spending_tx"), F.count("*")),
        "first_day": F.min("created_s") / SECONDS_PER_DAY,
        "active_days": (F.max("created_s") - F.min("created_s")) / SECONDS_PER_DAY,
        "held_s": F.avg(F.expr("decimal(spent_s - created_s)")),
    }
    # Decimal averages don't depend on summation order, which keeps training reproducible.
    for metric in (
        "input_count",
        "output_count",
        "output_btc",
        "fee_btc",
        "input_age_s",
    ):
        funding_metric, spending_metric = (
            F.col(f"{prefix}_{metric}").cast(TOTAL_TYPE) for prefix in ("paid", "next")
        )
        aggregates[f"paid_{metric}"] = F.avg(funding_metric)
        aggregates[f"next_{metric}"] = F.avg(F.when(is_spent, spending_metric))
    return aggregates


def _prefix_columns(metrics: DataFrame, join_key: str, prefix: str) -> DataFrame:
    return metrics.toDF(join_key, *(f"{prefix}_{name}" for name in metrics.columns[1:]))
