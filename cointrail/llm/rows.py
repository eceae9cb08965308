"""Unique row keys for any table, including those with null ids or duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize, materialize_with_count

KEY_SCHEMA = "key struct<id: bigint, variant: bigint>"

_COPIES_PER_RUN = 1_000


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def assign_unique_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Return `(key, row)`: each row as a struct, with a unique key `(id, variant)`.

    The variant is 0 where the id is unique. Rows that share an id, including null, are
    distinguished by content, and exact duplicates by a sequence number, so keys don't depend on
    partitioning or row order. If all ids are unique, the check reads only the id column.
    """
    key = _build_key(F.col(id_col).cast("bigint"), F.lit(0))
    keyed_df = df.select(key, F.struct("*").alias("row"))
    duplicate_keys, duplicate_key_count = materialize_with_count(
        keyed_df.groupBy("key").count().filter("count > 1")
    )
    if not duplicate_key_count:
        return keyed_df
    flagged_df = materialize(lookup_join(keyed_df, duplicate_keys, ["key"], "left"))
    unique_df = flagged_df.filter("count IS NULL").select("key", "row")
    return unique_df.unionByName(
        materialize(_disambiguate_duplicates(flagged_df.filter("count IS NOT NULL")))
    )


def select_keyed_texts(keyed_df: DataFrame, text_col: str) -> DataFrame:
    """Select `(key, text)` from the output of `assign_unique_keys`."""
    return keyed_df.select("key", sanitize_text(F.col("row")[text_col]).alias("text"))


def drop_rows_by_key(keyed_df: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join `assign_unique_keys` output with `keys_to_drop` and restore the original columns."""
    return keyed_df.join(keys_to_drop.hint("shuffle_hash"), "key", "left_anti").select(
        "row.*"
    )


def _build_key(row_id: Column, variant: Column) -> Column:
    return F.struct(row_id.alias("id"), variant.cast("bigint").alias("variant")).alias(
        "key"
    )


def _disambiguate_duplicates(keyed_df: DataFrame) -> DataFrame:
    """Count exact duplicates map-side, then regenerate them in chunks with sequence numbers."""
    distinct_df = keyed_df.groupBy(
        "key", F.sha2(F.to_json("row"), 256).alias("content")
    ).agg(F.first("row").alias("row"), F.count("*").alias("copies"))
    chunk_starts = F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_RUN)))
    chunks_df = distinct_df.withColumn("first", chunk_starts).repartition(
        "content", "first"
    )
    chunk_end = F.least(F.col("first") + _COPIES_PER_RUN - 1, "copies")
    numbered_df = chunks_df.withColumn(
        "serial", F.explode(F.sequence("first", chunk_end))
    )
    return numbered_df.select(
        _build_key(F.col("key.id"), F.xxhash64("content", "serial")), "row"
    )
