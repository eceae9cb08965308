"""Default target addresses and the watchlist used by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cointrail.sources.tables import read_table

DONATION_ADDRESS = "{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}"
RANSOM_ADDRESS = "{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}"


def read_watchlist(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Read the watchlist, optionally filtered by category. Addresses may appear more than once."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return (
        watchlist
        if category is None
        else watchlist.filter(F.col("category") == category)
    )
