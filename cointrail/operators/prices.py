"""An as-of join of timestamped rows with irregularly spaced price quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cointrail.functions.dates import SECONDS_PER_DAY, MAX_BLOCK_TIME_S, to_epoch_day

_MICROS_PER_SECOND = 1_000_000


def with_price(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `usd_per_btc`: the latest positive quote at or before each row's `epoch_s`, or null.

    Timestamp ties resolve to the highest quote. Rows and quotes are unioned, partitioned by day and
    sorted by time. Each day is seeded with the previous close, so no row is compared with more than
    one quote. Pre-aggregate the rows to whole seconds to bound the partition size.
    """
    quotes = _get_quotes_by_second(rates)
    timeline = df.withColumn("is_row", F.lit(True)).unionByName(
        quotes.unionByName(_forward_fill_daily_quotes(quotes)), allowMissingColumns=True
    )
    daily_window = Window.partitionBy(to_epoch_day(F.col("epoch_s"))).orderBy("epoch_s")
    return (
        timeline.withColumn("quote", F.max("quote").over(daily_window))
        .filter("is_row")
        .select(*df.columns, "quote.usd_per_btc")
    )


def _get_quotes_by_second(rates: DataFrame) -> DataFrame:
    """Deduplicate to the latest quote per second (rounded up), breaking ties by highest price."""
    seconds = F.unix_micros("quoted_at").cast("decimal(20,0)") / _MICROS_PER_SECOND
    effective_s = F.greatest(F.ceil(seconds).cast("bigint"), F.lit(0))
    return (
        rates.filter("usd_per_btc > 0")
        .groupBy(effective_s.alias("epoch_s"))
        .agg(F.max(F.struct("quoted_at", "usd_per_btc")).alias("quote"))
        .filter(F.col("epoch_s") <= MAX_BLOCK_TIME_S)
    )


def _forward_fill_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Forward-fill each day's closing quote to every midnight up to the next day with a quote."""
    day = to_epoch_day(F.col("epoch_s")).alias("day")
    closing_quotes = quotes.groupBy(day).agg(F.max("quote").alias("quote"))
    next_day = F.lead("day", default=MAX_BLOCK_TIME_S // SECONDS_PER_DAY + 1).over(
        Window.orderBy("day")
    )
    return (
        closing_quotes.withColumn("days", F.sequence(F.col("day") + 1, next_day))
        .select(F.explode("days").alias("day"), "quote")
        .select(
            (F.col("day").cast("bigint") * SECONDS_PER_DAY).alias("epoch_s"), "quote"
        )
    )
