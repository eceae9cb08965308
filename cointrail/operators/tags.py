"""Externally sourced tags that categorize address owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_categories(tags: DataFrame) -> DataFrame:
    """Return `(address, tag_id, category)` for each address's latest tag with a non-null category."""
    return (
        tags.filter("category IS NOT NULL")
        .groupBy("address")
        .agg(
            F.max("tag_id").alias("tag_id"),
            F.max_by("category", "tag_id").alias("category"),
        )
    )
