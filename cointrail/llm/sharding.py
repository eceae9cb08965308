"""Reproducible shuffling and sharding of a corpus, using a two-pass external shuffle.

The first pass distributes the records into buckets that fit in memory, using a seeded hash. The
second applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a
uniform permutation of the corpus (Rao, 1961; Sandelius, 1962), and the shards are equal contiguous
ranges of it. Records cross the network once and never leave the JVM.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.llm.arrays import to_list_array
from cointrail.llm.rows import assign_unique_keys
from cointrail.llm.runtime import Batches, map_batches, workspace
from cointrail.scaling.ordering import with_running_aggregates
from cointrail.sources import scratch

BUCKET_BYTES = 8 * 1024 * 1024


def record_size(text_col: str) -> Column:
    """Return the record size in bytes: the text's UTF-8 length (0 if null) plus 8 for the id."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 8


def write_shuffled_shards(
    docs: DataFrame,
    shard_count: int,
    output_dir: str | None = None,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write `docs` in random order as Parquet partitioned by shard, and return that table.

    Adds `shard` and `slot`, the row's consecutive position within its shard, both zero-based;
    existing columns with those names are replaced. Shard row counts differ by at most one. Every
    row is written exactly once, regardless of its text. Rows with duplicate texts or with null or
    duplicate ids, even exact duplicates, are shuffled like any others. An empty table produces no
    shards. `output_dir` must not exist, and defaults to scratch space.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    spark = docs.sparkSession
    output_dir = output_dir or scratch.new_scoped_path(spark)
    with workspace(spark):
        row_count, total_bytes = docs.agg(
            F.count("*"), F.sum(record_size(text_col))
        ).first()
        bucket = F.pmod(
            F.xxhash64(F.lit(seed), "key"),
            F.lit(ceil((total_bytes or 1) / bucket_bytes)),
        )
        bucketed_df = assign_unique_keys(docs, id_col).withColumn("bucket", bucket)
        shard_sql = f"position * {shard_count} DIV {max(row_count, 1)}"
        slot_sql = f"position - (({shard_sql}) * {row_count} + {shard_count - 1}) DIV {shard_count}"
        output_row = F.col("row").withField("slot", F.expr(slot_sql))
        output_row = output_row.withField("shard", F.expr(shard_sql).cast("int"))
        shards = (
            _assign_shuffled_positions(bucketed_df, seed)
            .select(output_row.alias("row"))
            .select("row.*")
        )
        shards.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            output_dir
        )
    return spark.read.schema(shards.schema).parquet(output_dir)


def _assign_shuffled_positions(bucketed_df: DataFrame, seed: int) -> DataFrame:
    """Assign each `row` a global `position`. Permuting a bucket requires only its row count."""
    bucket_sizes = scratch.materialize(bucketed_df.groupBy("bucket").count())
    buckets = with_running_aggregates(
        bucket_sizes, [], ["bucket"], sums={"first": F.col("count")}
    )
    schema = "bucket bigint, first bigint, places array<int>"
    permutations = map_batches(buckets, partial(_generate_permutations, seed), schema)
    index = F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    return (
        bucketed_df.withColumn("index", index)
        # Avoid a broadcast join: the permutations grow with the corpus, but Spark estimates them
        # to be as small as `bucket_sizes`.
        .join(permutations.hint("merge"), "bucket").selectExpr(
            "row", "first + places[index] AS position"
        )
    )


def _generate_permutations(seed: int, batches: Batches) -> Batches:
    for batch in batches:
        for bucket in batch.to_pylist():
            rng = np.random.default_rng([seed % 2**64, bucket["bucket"]])
            permutation = np.array(fisher_yates(bucket["count"], rng), np.int32)
            yield pa.record_batch(
                {
                    "bucket": [bucket["bucket"]],
                    "first": [bucket["first"]],
                    "places": to_list_array(
                        permutation, np.array([0, len(permutation)])
                    ),
                }
            )


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(count)`."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation
