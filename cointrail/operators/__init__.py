"""Ledger analyses. Each takes a `Ledger` or DataFrames and returns a DataFrame."""
