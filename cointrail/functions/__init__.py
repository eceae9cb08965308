"""Column expressions for amounts, dates and dump text, using only Spark's built-in functions."""
