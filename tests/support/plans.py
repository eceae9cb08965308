"""Capture physical query plans as text."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
