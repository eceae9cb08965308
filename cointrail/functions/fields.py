"""Strict parsers for the numeric fields of a dump line. Malformed values become null.

Spark's casts alone are too permissive: they accept tabs, control characters and non-ASCII digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cointrail.functions.amounts import AMOUNT_TYPE

# Possessive quantifiers keep matching linear-time on very long fields.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Zero with any exponent, or a huge negative exponent: both should parse as 0, but the cast fails.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A *+[+-]?(?:[0.]++[eE]|[0-9.]++[eE]-0*+[0-9]{6})"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit `data_type`, allowing surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_amount(text: Column) -> Column:
    """Parse a number such as `2`, `.5` or `1e-05`, rounding half away from zero to 8 places."""
    # Avoid `upper`: on first use, every executor spends several seconds building Unicode tables.
    is_zero_or_underflow = (text.contains("e") | text.contains("E")) & text.rlike(
        _ZERO_OR_UNDERFLOW_PATTERN
    )
    normalized = F.when(is_zero_or_underflow, "0").otherwise(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), normalized.try_cast(AMOUNT_TYPE))
