"""Daily count forecasting from the recent level, a damped trend and weekly seasonality.

The series has one row per day, so the windows used to fit the model are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.functions.amounts import ratio
from cointrail.functions.dates import DAYS_PER_WEEK

LEVEL_DAYS = 28
TREND_HALF_LIFE_DAYS = 56
SEASONALITY_HALF_LIFE_DAYS = 182

# The slope decays by DAMPING each day, and the total trend is capped at a fraction of the level.
DAMPING = 0.95
MAX_TREND_SHARE = 0.1

# A day is an outlier if its count exceeds this multiple of the rolling 90th percentile, plus one.
OUTLIER_FACTOR = 2

# Pseudo-count of transactions that shrinks each weekday's seasonal factor towards 1.
SEASONALITY_PRIOR_COUNT = 50


def forecast_daily_counts(series: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast a gap-free series `(day, tx_count)` as `(tx_date, actual_count, forecast_count)`.

    The forecast covers a holdout of the last `horizon_days` and the same number of future days.
    Returns no rows if the series is shorter than three horizons.
    """
    week_window = Window.orderBy("day").rowsBetween(
        -(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2
    )
    recent_count = F.when(F.col("ahead") > -LEVEL_DAYS, F.col("known"))
    days_from_level = F.col("ahead") + (LEVEL_DAYS - 1) / 2
    trend = (
        F.col("slope") * (1 - F.pow(F.lit(DAMPING), days_from_level)) / (1 - DAMPING)
    )
    max_trend = F.col("level") * MAX_TREND_SHARE
    baseline = F.col("level") + F.greatest(F.least(trend, max_trend), -max_trend)
    return (
        _build_forecast_frame(series, horizon_days)
        .withColumn("week_mean", F.avg("known").over(week_window))
        .withColumn("level", F.avg(recent_count).over(Window.partitionBy()))
        .withColumns({"slope": _trend_slope(), "rhythm": _weekday_factor()})
        .filter("ahead > 0")
        .select(
            F.date_from_unix_date("day").alias("tx_date"),
            "actual_count",
            (baseline * F.col("rhythm")).alias("forecast_count"),
        )
    )


def compute_holdout_error(forecast: DataFrame) -> DataFrame:
    """Return one row `(day_count, mean_absolute_error, mean_error)` for the holdout period."""
    error = F.expr("forecast_count - actual_count")
    return forecast.agg(
        F.count(error).alias("day_count"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("mean_error"),
    )


def _build_forecast_frame(series: DataFrame, horizon_days: int) -> DataFrame:
    """Append future days and add `ahead` (days past the training cutoff) and `known` (training count).

    Outliers such as spam spikes are replaced by the rolling median to protect trend and seasonality.
    """
    global_window = Window.partitionBy()
    month_window = Window.orderBy("day").rowsBetween(-LEVEL_DAYS // 2, LEVEL_DAYS // 2)
    rolling_median, rolling_p90 = (
        F.percentile("known", quantile).over(month_window) for quantile in (0.5, 0.9)
    )
    days_to_add = F.when(F.col("day") == F.col("last_day"), horizon_days).otherwise(0)
    return (
        series.withColumn("last_day", F.max("day").over(global_window))
        .withColumn("length", F.count("*").over(global_window))
        .filter(F.col("length") >= 3 * horizon_days)
        .withColumn("later", F.explode(F.sequence(F.lit(0), days_to_add)))
        .selectExpr(
            "day + later AS day",
            "if(later = 0, tx_count, NULL) AS actual_count",
            f"day + later - (last_day - {horizon_days}) AS ahead",
        )
        .withColumn("known", F.expr("if(ahead <= 0, actual_count, NULL)"))
        .withColumns(
            {"usual": rolling_median, "ceiling": OUTLIER_FACTOR * rolling_p90 + 1}
        )
        .withColumn("known", F.expr("if(known > ceiling, usual, known)"))
    )


def _recency_weight(half_life_days: int) -> Column:
    """Return an exponential decay weight for training days, and null for all other days."""
    return F.when(
        F.isnotnull("known"), F.pow(F.lit(2.0), F.col("ahead") / half_life_days)
    )


def _trend_slope() -> Column:
    """Return the weighted least-squares slope over the training days."""
    weight = _recency_weight(TREND_HALF_LIFE_DAYS)
    global_window = Window.partitionBy()

    def weighted_mean(value: Column) -> Column:
        return ratio(
            F.sum(weight * value).over(global_window), F.sum(weight).over(global_window)
        )

    x = F.col("ahead").cast("double")
    y = F.col("known")
    return ratio(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )


def _weekday_factor() -> Column:
    """Return the smoothed ratio of a weekday's counts to the centred 7-day moving average."""
    weight = _recency_weight(SEASONALITY_HALF_LIFE_DAYS)
    weekday_window = Window.partitionBy(F.col("day") % DAYS_PER_WEEK)
    observed, expected = (
        F.sum(weight * F.col(name)).over(weekday_window)
        for name in ("known", "week_mean")
    )
    return (observed + SEASONALITY_PRIOR_COUNT) / (expected + SEASONALITY_PRIOR_COUNT)
