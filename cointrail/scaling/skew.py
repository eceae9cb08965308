"""Skew-aware joins that salt hot keys to distribute them across tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which rules out joining rows to an aggregate on the same key. It also detects skew by
input size, so it misses keys with few input rows but high join fan-out. These helpers detect hot
keys first and salt only those. Key statistics affect partitioning only and never change a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.sources import scratch

SAMPLE_FRACTION = 0.01
ROWS_PER_SLICE = 50_000
ROWS_PER_TILE_SIDE = 1_000
MATCHES_PER_TASK = 10_000_000

# Broadcast thresholds, by actual row count, for a `tiled_join` side and for the key counts table.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 2_000_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 3% at 8 million keys.
SIEVE_WORDS = 2**20

_SALT_COL = "_salt"
_SLICE_COUNT_COL = "_slices"
_TILE_COLS = ("_tile_row", "_tile_column")


@dataclass(frozen=True)
class HotKeys:
    """Statistics on a table's frequent keys. Truthy if any key has too many rows for one task.

    `counts` holds `(_key_hash, _key_rows)` for all `key_count` keys estimated to have more than
    `ROWS_PER_TILE_SIDE` rows, with no limit on the number of keys. `greatest` is an approximate
    upper bound on the row count of any key.
    """

    counts: DataFrame | None = None
    key_count: int = 0
    greatest: int = 0

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect frequent keys with `sample`, unless the whole table fits in one task."""
        if scratch.has_small_inputs(rows):
            return cls(greatest=scratch.SMALL_TABLE_ROWS)
        return cls.sample(rows, keys)

    @classmethod
    def sample(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect frequent keys by sampling the key columns. Null is treated as a regular key."""
        return cls._stored(
            rows.select(F.xxhash64(*keys).alias("_key_hash"))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("_key_hash")
            .agg(F.ceil(F.count("*") / SAMPLE_FRACTION).alias("_key_rows"))
            .filter(F.col("_key_rows") > ROWS_PER_TILE_SIDE)
        )

    @classmethod
    def _stored(cls, counts: DataFrame) -> "HotKeys":
        # A ledger caches its key statistics, so they must outlive the current scratch scope.
        path = scratch.new_application_path(counts.sparkSession)
        metric = F.struct(
            F.count("*").alias("keys"), F.max("_key_rows").alias("greatest")
        )
        counts, (key_count, max_rows) = scratch.materialize_with_metric(
            counts, metric, path
        )
        return (
            cls(counts, key_count, max_rows)
            if key_count
            else cls(greatest=ROWS_PER_TILE_SIDE)
        )

    def __bool__(self) -> bool:
        return self.counts is not None and self.greatest > ROWS_PER_SLICE

    def __add__(self, other: "HotKeys") -> "HotKeys":
        """Return the key statistics for the union of two tables."""
        count_tables = [
            side.counts for side in (self, other) if side.counts is not None
        ]
        if not count_tables:
            return HotKeys(greatest=self.greatest + other.greatest)
        by_key = reduce(DataFrame.union, count_tables).groupBy("_key_hash")
        return self._stored(by_key.agg(F.sum("_key_rows").alias("_key_rows")))

    def overloads_join_with(self, other: "HotKeys") -> bool:
        """Return whether any join key could produce more than `MATCHES_PER_TASK` output rows."""
        return self.greatest * other.greatest > MATCHES_PER_TASK

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join skewed `rows` to `lookup_df`, which has few rows per key, salting the hot keys.

        `how` can be any inner or left join type.
        """
        joined = self.spread(rows, keys).join(
            self.replicate(lookup_df, keys), self.salted(keys), how
        )
        return joined.drop(_SALT_COL)

    def cluster(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by `keys` so that finer-grained aggregations need no additional shuffle.

        If any key is hot, skip the repartition and rely on map-side partial aggregation.
        """
        return rows if self else rows.repartition(*keys)

    def with_aggregates(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add the named per-key aggregates to each row. Results are undefined for null keys."""
        if not self:
            window = Window.partitionBy(*keys)
            return rows.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        agg_df = rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return self.join(rows, agg_df, keys, "left")

    def salted(self, keys: Sequence[str]) -> list[str]:
        """Return the join keys for the outputs of `spread` and `replicate`, including any salt."""
        return [*keys, _SALT_COL] if self else list(keys)

    def spread(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a salt that assigns each row of a hot key to one of the key's slices.

        The salt is derived from the partition ID: unlike a hash it separates duplicate rows, and
        unlike a random number it is stable across task retries.
        """
        if not self:
            return rows
        sliced = self.with_slices(rows, keys, ROWS_PER_SLICE)
        return sliced.withColumn(
            _SALT_COL, F.spark_partition_id() % F.col(_SLICE_COUNT_COL)
        ).drop(_SLICE_COUNT_COL)

    def replicate(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate the lookup rows of each hot key once per salt value."""
        if not self:
            return lookup_df
        return _replicate_across_slices(
            self.with_slices(lookup_df, keys, ROWS_PER_SLICE), _SALT_COL
        )

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into the rows with hot keys and the remaining rows."""
        sliced = self.with_slices(rows, keys, ROWS_PER_SLICE)
        is_hot = F.col(_SLICE_COUNT_COL) > 1
        return sliced.filter(is_hot).drop(_SLICE_COUNT_COL), sliced.filter(
            ~is_hot
        ).drop(_SLICE_COUNT_COL)

    def with_slices(
        self, rows: DataFrame, keys: Sequence[str], rows_per_slice: int
    ) -> DataFrame:
        """Add `_slices`, the number of slices (salt buckets) needed for each row's key.

        If the key counts are too large to broadcast, use a shuffle join and let AQE handle skew.
        """
        if self.counts is None:
            return rows.withColumn(_SLICE_COUNT_COL, F.lit(1))
        counts = self.counts.filter(F.col("_key_rows") > rows_per_slice)
        if self.key_count <= MAX_BROADCAST_KEYS:
            counts = F.broadcast(counts)
        slice_count = F.coalesce(
            F.ceil(F.col("_key_rows") / rows_per_slice), F.lit(1)
        ).cast("int")
        joined = rows.join(counts, F.xxhash64(*keys) == F.col("_key_hash"), "left")
        return joined.withColumn(_SLICE_COUNT_COL, slice_count).drop(
            "_key_hash", "_key_rows"
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table scan to `lookup_df`, which can be any size but has few rows per key.

    `lookup_df` is materialized first so its actual size is known. If it is small enough, Spark
    broadcasts it and `rows` is never shuffled. Otherwise, hot keys in `rows` are detected and salted.
    """
    lookup_df = scratch.materialize_if_large(lookup_df)
    hot_keys = (
        HotKeys()
        if scratch.has_small_inputs(lookup_df, share=0.2)
        else HotKeys.measure(rows, keys)
    )
    return hot_keys.join(rows, lookup_df, keys, how)


def apply_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `build_df`, allowing false positives, without shuffling `rows`.

    The keys are broadcast as a Bloom filter of bounded size. Key types must match in both tables.
    """
    # Wrap the hash in a generator so the optimizer does not recompute it for every reference.
    key_hash = F.explode(F.array(F.xxhash64(*keys)))
    rows, build_df = (side.withColumn("_hash", key_hash) for side in (rows, build_df))
    word_index = F.expr(f"pmod(shiftright(_hash, 24), {SIEVE_WORDS})")
    bit_positions = (
        f"int(shiftright(_hash, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_hash"
    )


def probe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Run a selective inner lookup join, shuffling only the `rows` that might match `lookup_df`.

    If `distinct` is set, `lookup_df` is deduplicated. Deduplication reuses the join's shuffle, as
    does any downstream aggregation on the join keys.
    """
    lookup_df = scratch.materialize_if_large(lookup_df)
    right = lookup_df.distinct() if distinct else lookup_df
    if scratch.has_small_inputs(rows):
        return rows.join(right, list(keys))
    if scratch.has_small_inputs(lookup_df, share=0.02):
        return rows.join(F.broadcast(right), list(keys))
    return HotKeys.measure(rows, keys).join(
        apply_bloom_filter(rows, lookup_df, keys), right.hint("merge"), keys
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_stats: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, splitting high-fan-out keys into tiles.

    A key with 100,000 rows per side becomes 100 x 100 tiles of about a million matches each,
    distributed across the cluster. Both sides are materialized and sampled unless `key_stats`, the
    statistics of their source tables, rule out high fan-out. If the row count of `right` is small
    enough, it is broadcast instead and `left` is repartitioned evenly.
    """
    # An explicit partition count stops AQE from coalescing partitions with small inputs.
    task_count = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if key_stats is None or key_stats[0].overloads_join_with(key_stats[1]):
        right, right_count = scratch.materialize_with_count(right)
        if right_count <= MAX_BROADCAST_ROWS:
            repartitioned = left.repartition(task_count, *left.columns)
            return scratch.mark_fan_out(
                repartitioned.join(F.broadcast(right), list(keys))
            )
        left = scratch.materialize_if_large(left)
        key_stats = HotKeys.sample(left, keys), HotKeys.sample(right, keys)
    left_hot_keys, right_hot_keys = key_stats
    if not left_hot_keys.overloads_join_with(right_hot_keys):
        return scratch.mark_fan_out(left.join(right, list(keys)))
    left, right = _salt_join_sides(left, right, keys, left_hot_keys, _TILE_COLS[0])
    right, left = _salt_join_sides(right, left, keys, right_hot_keys, _TILE_COLS[1])
    left, right = (
        side.repartition(task_count, *keys, *_TILE_COLS) for side in (left, right)
    )
    return scratch.mark_fan_out(
        left.join(right, [*keys, *_TILE_COLS]).drop(*_TILE_COLS)
    )


class PinnedRows:
    """Context manager that salts, repartitions, sorts and caches a DataFrame for repeated joins.

    The rows are first written to shared storage, unless `stored` indicates that they already come
    from a stored table, so recovering from executor loss requires only a re-read. Materialize
    results inside the `with` block, since the cache is released on exit.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], stored: bool = False):
        self.rows = self._arranged = rows if stored else scratch.materialize(rows)
        self._keys = list(keys)
        self.hot = HotKeys.measure(self.rows, keys)

    def __enter__(self) -> "PinnedRows":
        if not scratch.has_small_inputs(self.rows):
            keys = self.hot.salted(self._keys)
            salted_rows = self.hot.spread(self.rows, self._keys)
            self._arranged = (
                salted_rows.repartition(*keys).sortWithinPartitions(*keys).persist()
            )
        return self

    def __exit__(self, *exc_info) -> None:
        self._arranged.unpersist()

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the cached rows to `lookup_df` (few rows per key), shuffling only `lookup_df`."""
        lookup_df = self.hot.replicate(lookup_df, self._keys)
        return self._arranged.join(lookup_df, self.hot.salted(self._keys), how).drop(
            _SALT_COL
        )


def _salt_join_sides(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    salt = F.pmod(F.xxhash64(*salted_df.columns), F.col(_SLICE_COUNT_COL)).cast("int")
    salted_df, replicated_df = (
        hot_keys.with_slices(side, keys, ROWS_PER_TILE_SIDE)
        for side in (salted_df, replicated_df)
    )
    return salted_df.withColumn(name, salt).drop(
        _SLICE_COUNT_COL
    ), _replicate_across_slices(replicated_df, name)


def _replicate_across_slices(sliced: DataFrame, name: str) -> DataFrame:
    salt_values = F.explode(F.sequence(F.lit(0), F.col(_SLICE_COUNT_COL) - 1))
    return sliced.withColumn(name, salt_values).drop(_SLICE_COUNT_COL)
