"""Test column expressions against Python's handling of numbers, dates and literals."""

import ast
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cointrail.functions import amounts, dates, literals
from cointrail.functions.fields import parse_amount, parse_integer

# Synthetic numeric strings that could appear in a corrupted dump.
VALID_AMOUNTS = {
    "2": "2",
    " .5 ": "0.5",
    "5.": "5",
    "+1e-05": "0.00001",
    "4.70E+2": "470",
    "0.000000005": "0.00000001",
    "-0.000000005": "-0.00000001",
    "0.0000000049": "0",
    "99999999.999999994": "99999999.99999999",
    "0" * 60 + "1.5": "1.5",
    "0e999": "0",
    "0.0E+999": "0",
    "1e-400": "0",
    "1e-99999999999": "0",
}
INVALID_AMOUNTS = [
    *(
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1.2.3",
        "1 2",
        "1_0",
        "0x10",
        "1d",
        "NaN",
        "inf",
        "\t1",
        "1\n",
    ),
    *("١", "99999999.999999995", "1e8", "1e99999999999", "9" * 20_000),
]
VALID_INTEGERS = {
    "0": 0,
    " 01 ": 1,
    "+7": 7,
    "-2147483648": -(2**31),
    "0" * 40 + "3": 3,
}
INVALID_INTEGERS = ["", "+", "1.0", "1e2", "1_2", "2147483648", "\t1", "1\r", "١", "1L"]


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_amounts_round_half_away_from_zero(spark):
    assert evaluate(spark, parse_amount, list(VALID_AMOUNTS)) == list(
        map(Decimal, VALID_AMOUNTS.values())
    )


def test_invalid_amounts_parse_to_null(spark):
    assert set(evaluate(spark, parse_amount, INVALID_AMOUNTS)) == {None}


def test_parse_integer_accepts_only_signed_ascii_digits(spark):
    assert evaluate(spark, parse_integer, list(VALID_INTEGERS)) == list(
        VALID_INTEGERS.values()
    )
    assert set(evaluate(spark, parse_integer, INVALID_INTEGERS)) == {None}


def test_unit_conversion_preserves_sixteen_digit_precision(spark):
    texts = ["99999999.99999999", "-0.00000001", "0"]

    def round_trip(text):
        return amounts.from_units(amounts.to_units(parse_amount(text)).cast("bigint"))

    assert evaluate(spark, round_trip, texts) == list(map(Decimal, texts))


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Asia/Kolkata"])
def test_month_labels_follow_gregorian_calendar(spark, zone):
    timestamps = [
        dates.MIN_CALENDAR_TIME_S + dates.SECONDS_PER_DAY,
        -12_219_292_801,
        -1,
        0,
        1_372_635_000,
    ]
    epoch = datetime.fromtimestamp(0, UTC)
    local_datetimes = [
        (epoch + timedelta(seconds=ts)).astimezone(ZoneInfo(zone)) for ts in timestamps
    ]

    def build_labels(epoch_s):
        month = dates.to_month_index(dates.to_local_seconds(epoch_s, zone))
        return F.array(dates.month_label(month), dates.named_month_label(month))

    expected = [
        [f"{dt.year:04}-{dt:%m}", f"{dt.year:04} {dt:%b}"] for dt in local_datetimes
    ]
    assert evaluate(spark, build_labels, timestamps) == expected


def test_month_labels_at_calendar_boundaries(spark):
    timestamps = [dates.MIN_CALENDAR_TIME_S, dates.MAX_CALENDAR_TIME_S]
    labels = evaluate(
        spark,
        lambda epoch_s: dates.month_label(dates.to_month_index(epoch_s)),
        timestamps,
    )
    assert labels == ["0001-01", "9999-12"]


def test_text_literals_round_trip(spark):
    texts = ["{A}", "", "it's", "back\\slash'", 'two\nlines"', "\0é", None]
    rendered = evaluate(spark, literals.text_literal, texts)
    assert list(map(ast.literal_eval, rendered)) == texts


def test_amount_literals_are_plain_decimals(spark):
    texts = ["16.0", "0.0", "0.00000001", "-1234567.05", "100.0"]
    assert (
        evaluate(spark, lambda text: literals.amount_literal(parse_amount(text)), texts)
        == texts
    )
