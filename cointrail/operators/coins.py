"""Output lifecycle analysis: input resolution, spend times and unspent outputs (UTXOs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import ratio, total
from cointrail.ledger import OUTPOINT_KEY, PREVOUT_KEY, TX_KEY, Ledger, as_prevouts

# Maps each age band to its inclusive lower bound in days.
AGE_BANDS = {"under_30d": 0, "under_365d": 30, "under_1095d": 365, "older": 1095}


def resolve_inputs(ledger: Ledger) -> DataFrame:
    """Add the spent output's amount and address to each input.

    The `status` column is `minted`, `missing` or `resolved`.
    """
    joined_inputs = ledger.hot.prevouts.join(
        ledger.claims, as_prevouts(ledger.coins), PREVOUT_KEY, "left"
    )
    # Minted inputs all have a null join key, so they bypass the join to avoid skew.
    minted_inputs = ledger.input_rows.filter("prev_tx IS NULL").distinct()
    status = (
        F.when(F.isnull("prev_tx"), "minted")
        .when(F.isnull("value_btc"), "missing")
        .otherwise("resolved")
    )
    return joined_inputs.unionByName(minted_inputs, allowMissingColumns=True).select(
        *TX_KEY, *PREVOUT_KEY, status.alias("status"), "value_btc", "address"
    )


def get_unspent_outputs(ledger: Ledger) -> DataFrame:
    """Return outputs that are not referenced by any input."""
    return ledger.coins.join(ledger.spent_outpoints, OUTPOINT_KEY, "left_anti")


def with_spent_flag(ledger: Ledger) -> DataFrame:
    """Return every output with an `is_spent` flag that is true if any input references it."""
    spent_outpoints = ledger.spent_outpoints.withColumn("is_spent", F.lit(True))
    return ledger.coins.join(spent_outpoints, OUTPOINT_KEY, "left").fillna(
        {"is_spent": False}
    )


def compute_output_lifetimes(ledger: Ledger) -> DataFrame:
    """Return every output with its creation time and month, spending transaction and spend time.

    If an output has multiple spends, keep the earliest, sorting null timestamps last and breaking
    ties by transaction hash.
    """
    first_spends = (
        ledger.hot.spenders.join(
            ledger.input_rows.dropna(), ledger.times, TX_KEY, "left"
        )
        .groupBy(*PREVOUT_KEY)
        .agg(F.min(F.struct(F.isnull("epoch_s"), "epoch_s", "tx_hash")).alias("first"))
        .select(*PREVOUT_KEY, "first.tx_hash", "first.epoch_s")
        .toDF(*OUTPOINT_KEY, "spending_tx", "spent_s")
    )
    outputs = ledger.coins.join(first_spends, OUTPOINT_KEY, "left")
    month_label = dates.month_label(dates.to_month_index(F.col("epoch_s")))
    return ledger.hot.creators.join(outputs, ledger.times, TX_KEY, "left").select(
        *OUTPOINT_KEY,
        "value_btc",
        "address",
        F.col("epoch_s").alias("created_s"),
        F.coalesce(month_label, F.lit("unknown")).alias("month_label"),
        "spending_tx",
        "spent_s",
    )


def coin_days_destroyed(ledger: Ledger) -> DataFrame:
    """Compute daily coin days destroyed: the value spent, weighted by output age in days."""
    prevouts = as_prevouts(ledger.timed_outputs).withColumnRenamed(
        "epoch_s", "created_s"
    )
    spends = ledger.hot.prevouts.join(ledger.claims, prevouts, PREVOUT_KEY)
    coin_seconds = F.expr("value_btc * greatest(epoch_s - created_s, 0)")
    return (
        ledger.hot.spenders.join(spends, ledger.times, TX_KEY)
        .groupBy(dates.to_utc_date(F.col("epoch_s")).alias("spend_date"))
        .agg(
            F.count("*").alias("spend_count"),
            F.sum("value_btc").alias("spent_btc"),
            ratio(F.sum(coin_seconds), F.lit(dates.SECONDS_PER_DAY)).alias("coin_days"),
        )
        .withColumn("mean_age_days", ratio("coin_days", "spent_btc"))
    )


def unspent_age_by_month(ledger: Ledger) -> DataFrame:
    """Compute the count and value of unspent outputs at each month end, by age band.

    Outputs are pre-aggregated by the months in which they enter each band and the month in which
    they are spent, so only the aggregated rows are exploded by month.
    """
    created_s = F.col("created_s")
    # Subtract one second so that an age reached exactly at month end counts toward that month.
    entry_months = [
        dates.to_month_index(
            created_s + max(days * dates.SECONDS_PER_DAY - 1, 0)
        ).alias(band)
        for band, days in AGE_BANDS.items()
    ]
    cohorts = (
        compute_output_lifetimes(ledger)
        .filter(created_s.isNotNull())
        .groupBy(
            *entry_months, dates.to_month_index(F.col("spent_s")).alias("spent_month")
        )
        .agg(F.count("*").alias("output_count"), F.sum("value_btc").alias("held_btc"))
    )
    end_month_exclusive = ledger.times.agg(
        dates.to_month_index(F.max("epoch_s")) + 1
    ).scalar()
    bands = list(AGE_BANDS)
    band_intervals = [
        F.struct(
            F.lit(band).alias("age_band"),
            F.col(band).alias("entered"),
            F.least(next_band, "gone").alias("left"),
        )
        for band, next_band in zip(bands, [*bands[1:], "gone"])
    ]
    return (
        cohorts.withColumn("gone", F.coalesce("spent_month", end_month_exclusive))
        .select("output_count", "held_btc", F.inline(F.array(*band_intervals)))
        .filter(F.col("entered") < F.col("left"))
        .withColumn("month", F.explode(F.sequence("entered", F.col("left") - 1)))
        .groupBy("month", "age_band")
        .agg(
            F.sum("output_count").alias("output_count"),
            total("held_btc").alias("held_btc"),
        )
        .transform(dates.label_months)
    )
