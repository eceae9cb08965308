"""Exact arithmetic on coin amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(16,8)"
TOTAL_TYPE = "decimal(26,8)"
UNITS_PER_COIN = 100_000_000
UNIT = Decimal("0.00000001")


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate the amounts that match `where` into an exact sum, or 0 if there are none."""
    amount = _to_column(amount)
    if where is not None:
        amount = F.when(where, amount)
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def to_units(amount: Column | str) -> Column:
    """Convert an amount or total in coins to an integer number of base units (satoshis)."""
    return (_to_column(amount) * UNITS_PER_COIN).cast("decimal(26,0)")


def from_units(units: Column) -> Column:
    """Convert an integer number of base units (satoshis) to a total in coins."""
    return (units.cast("decimal(26,0)") * F.lit(UNIT)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
