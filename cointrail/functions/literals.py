"""Render columns as Python literals, so that `ast.literal_eval` can parse a report line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape backslashes first, since the other escapes introduce backslashes.
_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\x00"}


def text_literal(text: Column) -> Column:
    """Render a string as an escaped, single-line `'text'` literal, or `None` if null."""
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(_enclose("'", text, "'"), F.lit("None"))


def amount_literal(amount: Column) -> Column:
    """Render an exact amount with no exponent or extra trailing zeros, e.g. `16.0` or `0.00001`."""
    digits = F.replace(F.format_number(amount, 8), F.lit(","))
    return F.coalesce(F.regexp_replace(digits, r"(\.[0-9]+?)0*$", "$1"), F.lit("None"))


def text_list_literal(texts: Column) -> Column:
    """Render a string array as a list literal, e.g. `['a', 'b']`."""
    return _enclose("[", F.array_join(F.transform(texts, text_literal), ", "), "]")


def pair_literal(first: Column, second: Column) -> Column:
    """Combine two rendered literals into the tuple literal `(first, second)`."""
    return _enclose("(", F.concat_ws(", ", first, second), ")")


def _enclose(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))
