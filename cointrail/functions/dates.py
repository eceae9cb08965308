"""Calendar arithmetic on Unix seconds, independent of the session's time zone and locale.

Days and months are plain integers (days since 1970, months since year 0), which are cheap to
group by and subtract. Labels are formatted after aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

# The first second of year 1 and the last of year 9999.
MIN_CALENDAR_TIME_S = -62_135_596_800
MAX_CALENDAR_TIME_S = 253_402_300_799

# Block times are unsigned 32-bit integers, so a ledger spans at most 49,711 days or 1,634 months.
MAX_BLOCK_TIME_S = 4_294_967_295

_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"


def is_calendar_time(epoch_s: Column) -> Column:
    """Check whether a timestamp falls in the years 1 to 9999."""
    return epoch_s.between(MIN_CALENDAR_TIME_S, MAX_CALENDAR_TIME_S)


def is_block_time(epoch_s: Column) -> Column:
    """Check for a valid block time, rejecting the zeros and millisecond values in dirty data."""
    return epoch_s.between(1, MAX_BLOCK_TIME_S)


def to_local_seconds(epoch_s: Column, time_zone: str) -> Column:
    """Shift Unix seconds so that interpreting them as UTC gives the local time in `time_zone`."""
    if time_zone == "UTC":
        return epoch_s
    timestamp = F.timestamp_seconds(F.when(is_calendar_time(epoch_s), epoch_s))
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))


def to_epoch_day(epoch_s: Column) -> Column:
    """Convert Unix seconds to UTC days since the epoch."""
    return F.floor(epoch_s / SECONDS_PER_DAY).cast("int")


def to_utc_date(epoch_s: Column) -> Column:
    """Convert Unix seconds to a UTC date."""
    return F.date_from_unix_date(to_epoch_day(epoch_s))


def to_month_index(epoch_s: Column) -> Column:
    """Convert Unix seconds to a UTC month index (months since year 0)."""
    date = to_utc_date(epoch_s)
    return F.year(date) * 12 + F.month(date) - 1


def year_label(month: Column) -> Column:
    """Format the year of a month index, e.g. `2009`."""
    return F.lpad(F.floor(month / 12).cast("string"), 4, "0")


def month_label(month: Column) -> Column:
    """Format a month index as year and month, e.g. `2009-01`."""
    month_of_year = F.lpad((month % 12 + 1).cast("string"), 2, "0")
    return F.concat(year_label(month), F.lit("-"), month_of_year)


def named_month_label(month: Column) -> Column:
    """Format a month index as year and month name, e.g. `2009 Jan`."""
    month_name = F.get(F.split(F.lit(_MONTH_NAMES), " "), month % 12)
    return F.concat(year_label(month), F.lit(" "), month_name)


def with_month(rows: DataFrame) -> DataFrame:
    """Add a `month` index column derived from `epoch_s`."""
    return rows.withColumn("month", to_month_index(F.col("epoch_s")))


def label_months(rows: DataFrame) -> DataFrame:
    """Replace the `month` index column with `month_label`, preserving column order."""
    labelled = rows.withColumn("month", month_label(F.col("month")))
    return labelled.withColumnRenamed("month", "month_label")
