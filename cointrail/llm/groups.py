"""Build duplicate groups from candidate buckets without loading a whole bucket into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cointrail.scaling.components import connected_components
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize

TILE_KEY = ("bucket", "first_block", "second_block")


def merge_overlapping_buckets(members: DataFrame, block_rows: int) -> DataFrame:
    """Merge buckets of `(bucket, node, cluster)` rows that contain mostly the same nodes.

    Buckets with the same minimum node hash are merged, unless that would produce more rows in
    `tiles`. Nodes that shared a bucket still do; `origins` lists each row's original buckets.
    """
    num_blocks = F.ceil(F.count("*") / block_rows)
    min_hashes = members.groupBy("bucket").agg(
        F.min(F.xxhash64("node")).alias("home"), num_blocks.alias("blocks")
    )
    merged_members = materialize(
        lookup_join(members, materialize(min_hashes), ["bucket"])
        .groupBy("home", "node", "cluster")
        .agg(F.collect_list("bucket").alias("origins"), F.sum("blocks").alias("blocks"))
    )
    merge_flags = merged_members.groupBy("home").agg(
        (F.count("*") * num_blocks <= F.sum("blocks")).alias("pays")
    )
    buckets = F.when(F.col("pays"), F.array("home")).otherwise(F.col("origins"))
    return (
        lookup_join(merged_members, materialize(merge_flags), ["home"])
        .withColumn("bucket", F.explode(buckets))
        .selectExpr(
            "bucket", "node", "cluster", "if(pays, origins, array(bucket)) AS origins"
        )
    )


def tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign `(bucket, node, cluster, ...)` rows to tiles of one or two blocks of `block_rows`.

    Nodes in the same `cluster` are already known to match. Every other pair in a bucket is compared
    in exactly one tile, identified by `TILE_KEY`: a single-block tile covers all its pairs, and a
    two-block tile covers pairs with different values of `block`. A large cluster gets dedicated
    blocks that are never paired with each other, so a bucket full of duplicates has linear cost.
    """
    is_large = F.col("count") > block_rows
    bucket_window = Window.partitionBy("bucket")
    preceding_window = bucket_window.orderBy("cluster").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_range = F.struct(
        F.coalesce(F.sum("own").over(preceding_window), F.lit(0)).alias("first"),
        "own",
        F.sum("own").over(bucket_window).alias("total"),
        F.when(F.col("cluster").isNull(), 0).otherwise(F.col("own")).alias("skipped"),
    )
    block_ranges = materialize(
        members.groupBy("bucket", "cluster")
        .count()
        .groupBy("bucket", F.when(is_large, F.col("cluster")).alias("cluster"))
        .agg(F.ceil(F.sum("count") / block_rows).alias("own"))
        .select("bucket", "cluster", block_range.alias("part"))
        .filter("part.total > 1")
    )
    shared_ranges = block_ranges.filter("cluster IS NULL").select(
        "bucket", F.col("part").alias("pool")
    )
    joined = lookup_join(members, block_ranges, ["bucket", "cluster"], "left")
    joined = lookup_join(joined, shared_ranges, ["bucket"], "left")
    single_block_range = F.expr(
        "named_struct('first', 0L, 'own', 1L, 'total', 1L, 'skipped', 0L)"
    )
    return (
        joined.withColumn("part", F.coalesce("part", "pool", single_block_range))
        .filter("part.total > part.skipped")
        .withColumn("block", F.expr("part.first + pmod(xxhash64(node), part.own)"))
        .withColumn(
            "other", F.expr("explode(sequence(0L, part.total - part.skipped - 1))")
        )
        .withColumn(
            "other", F.expr("if(other < part.first, other, other + part.skipped)")
        )
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
        .drop("part", "pool", "other")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, cluster)` for each node linked to another by the integer edges `(a, b)`."""
    labels = connected_components(edges.selectExpr("string(a) AS a", "string(b) AS b"))
    return labels.selectExpr("bigint(node) AS node", "bigint(label) AS cluster")


def with_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `leader` to `(node, least, ...)` rows: the minimum `least` in the connected component."""
    labelled = materialize(
        nodes.select("node", "least").join(find_connected_components(edges), "node")
    )
    representatives = materialize(
        labelled.groupBy("cluster").agg(F.min("least").alias("leader"))
    )
    assignments = lookup_join(labelled, representatives, ["cluster"]).select(
        "node", "leader"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "leader", F.coalesce("leader", "least")
    )
