"""Column expressions that validate candidate identifiers found by pattern matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digit_count(value: Column) -> Column:
    return F.length(_extract_digits(value))


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in `value` pass the Luhn check of ISO/IEC 7812."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        _array_sum(
            F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
        )
        % 10
        == 0
    )


def passes_mod_11(value: Column) -> Column:
    """Return whether the digits, weighted 1, 2, 3, ... from the right, sum to a multiple of 11."""
    digits = F.split(F.reverse(_extract_digits(value)), "")
    return (
        _array_sum(
            F.transform(digits, lambda digit, index: digit.cast("int") * (index + 1))
        )
        % 11
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Return whether an IBAN, with or without spaces, passes the ISO 13616 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def has_byte_sized_parts(value: Column) -> Column:
    """Return whether every dot-separated number is at most 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)
