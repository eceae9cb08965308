"""Ledger activity metrics by month, day and block.

Unpartitioned windows run over one row per month or day, so their size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import ratio, total
from cointrail.ledger import TX_KEY, Ledger
from cointrail.scaling.ordering import with_running_aggregates
from cointrail.scaling.skew import HotKeys

GROWTH_WINDOW_DAYS = 28

# A simple payment has at most this many inputs and this many outputs.
MAX_SIMPLE_TX_WIDTH = 2


def count_by_month(transactions: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return `(month, tx_count)` for batch or streaming rows with `epoch_s`, without deduplicating."""
    local_s = dates.to_local_seconds(F.col("epoch_s"), time_zone)
    return (
        transactions.filter(dates.is_calendar_time(local_s))
        .groupBy(dates.to_month_index(local_s).alias("month"))
        .agg(F.count("*").alias("tx_count"))
    )


def compute_monthly_counts(
    transactions: DataFrame, time_zone: str = "UTC", use_month_names: bool = False
) -> DataFrame:
    """Return `(month_no, month_label, tx_count)`, labelled `2009-01` (`2009 Jan` if `use_month_names`).

    Months without transactions are omitted; `month_no` numbers the rest chronologically from 1.
    """
    format_label = dates.named_month_label if use_month_names else dates.month_label
    return count_by_month(transactions, time_zone).select(
        F.row_number().over(Window.orderBy("month")).alias("month_no"),
        format_label(F.col("month")).alias("month_label"),
        "tx_count",
    )


def compute_monthly_counts_by_zone(
    transactions: DataFrame, time_zones: Sequence[str]
) -> DataFrame:
    """Count rows per local month for each time zone in a single scan. Includes `epoch_s = 0`."""
    epoch_s = F.col("epoch_s")
    local_months = [
        F.struct(
            F.lit(zone).alias("zone_name"),
            dates.to_month_index(dates.to_local_seconds(epoch_s, zone)).alias("month"),
        )
        for zone in dict.fromkeys(time_zones)
    ]
    return (
        transactions.filter(epoch_s.between(0, dates.MAX_BLOCK_TIME_S))
        .select(F.inline(F.array(*local_months)))
        .groupBy("zone_name", "month")
        .agg(F.count("*").alias("tx_count"))
        .transform(dates.label_months)
    )


def compute_daily_counts(ledger: Ledger) -> DataFrame:
    """Return `(day, tx_count)` from the first transaction day to the last, filling gaps with 0."""
    day = F.col("day")
    next_active_day = F.coalesce(F.lead(day).over(Window.orderBy(day)), day + 1)
    return (
        ledger.times.groupBy(dates.to_epoch_day(F.col("epoch_s")).alias("day"))
        .count()
        .select("count", F.sequence(day, next_active_day - 1).alias("days"))
        .select("count", F.posexplode("days").alias("days_since", "day"))
        .selectExpr("day", "if(days_since = 0, count, 0) AS tx_count")
    )


def compute_daily_trend(ledger: Ledger) -> DataFrame:
    """Return daily counts with a 7-day moving average, running total and 28-day growth ratio."""
    day_window = Window.orderBy("day")
    current_total = F.sum("tx_count").over(
        day_window.rowsBetween(1 - GROWTH_WINDOW_DAYS, 0)
    )
    previous_total = F.sum("tx_count").over(
        day_window.rowsBetween(1 - 2 * GROWTH_WINDOW_DAYS, -GROWTH_WINDOW_DAYS)
    )
    has_both_periods = F.row_number().over(day_window) >= 2 * GROWTH_WINDOW_DAYS
    return compute_daily_counts(ledger).select(
        F.date_from_unix_date("day").alias("tx_date"),
        "tx_count",
        F.avg("tx_count")
        .over(day_window.rowsBetween(1 - dates.DAYS_PER_WEEK, 0))
        .alias("mean_7d"),
        F.sum("tx_count").over(day_window).alias("running_count"),
        F.when(has_both_periods, ratio(current_total, previous_total)).alias(
            "growth_28d"
        ),
    )


def count_monthly_tx_shapes(ledger: Ledger) -> DataFrame:
    """Count transactions by month and shape (e.g. fan-in, fan-out), with subtotals labelled `all`."""
    has_many_inputs = F.col("in_count") > MAX_SIMPLE_TX_WIDTH
    has_many_outputs = F.col("out_count") > MAX_SIMPLE_TX_WIDTH
    shape = (
        F.when(F.isnull("in_count") | F.isnull("out_count"), "unknown")
        .when(has_many_inputs & has_many_outputs, "many_to_many")
        .when(has_many_inputs, "fan_in")
        .when(has_many_outputs, "fan_out")
        .otherwise("simple")
    )
    counts = (
        ledger.transactions.filter("epoch_s IS NOT NULL")
        .transform(dates.with_month)
        .groupBy("month", shape.alias("shape"))
        .count()
        .transform(dates.label_months)
    )
    month_total = F.max("tx_count").over(Window.partitionBy("month_label"))
    return (
        counts.cube("month_label", "shape")
        .agg(F.sum("count").alias("tx_count"))
        .fillna("all")
        .withColumn("tx_share", ratio("tx_count", month_total))
    )


def monthly_value_moved(ledger: Ledger) -> DataFrame:
    """Break down monthly output value into newly minted, returned to a sender, and moved."""
    is_sender = F.expr("spend_count > 0 AND address IS NOT NULL")
    output_totals = (
        ledger.entries.filter("receipt_count > 0")
        .groupBy(*TX_KEY)
        .agg(
            F.sum("receipt_count").alias("output_count"),
            total("credit_btc").alias("output_btc"),
            total("credit_btc", where=is_sender).alias("returned_btc"),
            total("credit_btc", where=~is_sender).alias("moved_btc"),
        )
    )
    coinbase_txs = (
        ledger.input_rows.filter("prev_tx IS NULL").select(*TX_KEY).distinct()
    )
    is_coinbase = F.isnotnull("minted")
    return (
        output_totals.join(ledger.times, TX_KEY)
        .join(coinbase_txs.withColumn("minted", F.lit(True)), TX_KEY, "left")
        .transform(dates.with_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("output_count").alias("output_count"),
            total("output_btc").alias("output_btc"),
            total("output_btc", where=is_coinbase).alias("minted_btc"),
            total("returned_btc", where=~is_coinbase).alias("returned_btc"),
            total("moved_btc", where=~is_coinbase).alias("moved_btc"),
        )
        .transform(dates.label_months)
    )


def summarize_blocks(ledger: Ledger) -> DataFrame:
    """Return each block's time, transaction count, output value and seconds since the prior block."""
    epoch_s = F.col("epoch_s")
    block_txs = (
        ledger.transaction_rows.filter("block_hash IS NOT NULL")
        .groupBy("block_hash", *TX_KEY)
        .agg(F.min(F.when(dates.is_block_time(epoch_s), epoch_s)).alias("epoch_s"))
    )
    output_totals = ledger.outputs.groupBy(*TX_KEY).agg(
        F.sum("value_btc").alias("output_btc")
    )
    blocks = (
        HotKeys.measure(ledger.transaction_rows, TX_KEY)
        .join(block_txs, output_totals, TX_KEY, "left")
        .groupBy("block_hash")
        .agg(
            F.min("epoch_s").alias("block_s"),
            F.count("*").alias("tx_count"),
            total("output_btc").alias("output_btc"),
        )
    )
    return (
        with_running_aggregates(
            blocks, [], ["block_s", "block_hash"], maxima={"before_s": F.col("block_s")}
        )
        .withColumn("gap_s", F.expr("block_s - before_s"))
        .drop("before_s")
    )
