"""Skew-aware joins, ordering operations and graph algorithms."""
