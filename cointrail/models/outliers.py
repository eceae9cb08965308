"""Outlier detection that scores transactions by the rarity of their metrics.

The model is a set of histograms (Goldstein and Dengel, "Histogram-based outlier score", 2012)
with log2-scale bins. Some cover two metrics, to catch values that are normal individually but
anomalous together, such as a high fee on a tiny payment. Unlike a cluster distance, a score can
be explained by the histogram that contributes most to it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.ledger import TX_KEY
from cointrail.scaling.ordering import with_running_aggregates

# Width of the first bin for each metric.
BIN_UNITS = {
    "output_btc": 0.0001,
    "smallest_btc": 0.0001,
    "fee_btc": 0.00001,
    "input_count": 1,
    "output_count": 1,
    "input_age_s": 600,
}

# Histogram name -> (scored metric, optional conditioning metric).
HISTOGRAMS = {
    "amount": ("output_btc", None),
    "smallest_output": ("smallest_btc", "output_btc"),
    "fee": ("fee_btc", None),
    "fee_for_amount": ("fee_btc", "output_btc"),
    "input_count": ("input_count", None),
    "output_count": ("output_count", None),
    "outputs_for_inputs": ("output_count", "input_count"),
    "coin_age": ("input_age_s", None),
}

_BIN_KEYS = ["histogram", "given_bin", "bin"]


def fit(metrics: DataFrame) -> DataFrame:
    """Return `(histogram, given_bin, bin, surprise)`, where surprise is log(mode count / bin count)."""
    mode_count = F.max("count").over(Window.partitionBy("histogram", "given_bin"))
    bin_counts = (
        metrics.select(F.inline(_histogram_bins())).dropna().groupBy(*_BIN_KEYS).count()
    )
    return bin_counts.select(
        *_BIN_KEYS, F.log(mode_count / F.col("count")).alias("surprise")
    )


def score(metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Add an outlier `score`, its `main_reason` and a `rank`, where 1 is the most anomalous.

    Null metrics contribute 0. Bins not seen in training get the model's maximum surprise.
    """
    max_surprise = model.agg(F.max("surprise")).scalar()
    surprise = F.when(F.isnull("bin"), 0.0).otherwise(
        F.coalesce("surprise", max_surprise)
    )
    # Each metric has under 200 log-scale bins, so the model is safe to broadcast at any data size.
    histogram_scores = (
        metrics.select("*", F.inline(_histogram_bins()))
        .join(F.broadcast(model), _BIN_KEYS, "left")
        .withColumn("surprise", surprise)
        .groupBy(*metrics.columns)
        .agg(F.array(*map(_histogram_score, HISTOGRAMS)).alias("parts"))
    )
    scored = histogram_scores.selectExpr(
        *metrics.columns,
        "round(aggregate(parts.surprise, 0D, (sum, part) -> sum + part), 6) AS score",
        "array_max(parts).histogram AS main_reason",
    )
    ranked = with_running_aggregates(
        scored, [], [F.desc("score"), *TX_KEY], sums={"ahead": F.lit(1)}
    )
    return ranked.selectExpr(
        "ahead + 1 AS rank", *TX_KEY, "score", "main_reason", *BIN_UNITS
    )


def _histogram_score(histogram: str) -> Column:
    surprise = F.max(F.when(F.col("histogram") == histogram, F.col("surprise")))
    return F.struct(surprise.alias("surprise"), F.lit(histogram).alias("histogram"))


def _histogram_bins() -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("histogram"),
                (_log_bin(conditioned_on) if conditioned_on else F.lit(0)).alias(
                    "given_bin"
                ),
                _log_bin(metric).alias("bin"),
            )
            for name, (metric, conditioned_on) in HISTOGRAMS.items()
        )
    )


def _log_bin(metric: str) -> Column:
    value = F.col(metric).cast("double")
    return (
        F.signum(value) * F.ceil(F.log2(1 + F.abs(value) / BIN_UNITS[metric]))
    ).cast("int")
