"""Top-k rankings and running aggregates that avoid shuffling a large group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.scaling.skew import HotKeys
from cointrail.sources.scratch import materialize, materialize_if_large

_SLICE_COL = "_slice"

SortOrder = Sequence[Column | str]


def top_k(rows: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with a leading 1-based `rank`. Each task emits only its top `k`."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so large groups are pruned map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    large_groups: bool = True,
) -> DataFrame:
    """Add the named running sums and maxima over the *preceding* rows in each group.

    Summing ones gives positions, summing amounts gives offsets, and the maximum of the sort key
    identifies the previous row. The first row has sums of 0 and null maxima. Group keys must not
    be null, and `group_by` may be empty for a global ordering.

    Rows are range-partitioned so that a large group spans many slices. Each slice evaluates its
    own window and combines the result with the aggregates of the preceding slices. If all groups
    are known to be small, pass `large_groups=False` to use a plain window.
    """
    sums, maxima = sums or {}, maxima or {}
    if not large_groups:
        return rows.withColumns(
            _preceding_row_aggregates(group_by, order_by, sums, maxima)
        )
    sliced = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
    )
    keys = [_SLICE_COL, *group_by]
    local_aggs = _preceding_row_aggregates(keys, order_by, sums, maxima)
    offset = F.col("_carried")
    running_aggs = {
        name: local_aggs[name] + F.coalesce(offset[name], F.lit(0)) for name in sums
    }
    running_aggs |= {
        name: F.greatest(local_aggs[name], offset[name]) for name in maxima
    }
    slice_offsets = _compute_slice_offsets(sliced, group_by, sums, maxima)
    return (
        sliced.join(slice_offsets, keys, "left")
        .withColumns(running_aggs)
        .drop(_SLICE_COL, "_carried")
    )


def with_running_aggregates_skew_aware(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply `with_running_aggregates`, slicing hot groups and using a plain window for the rest."""
    rows = materialize_if_large(rows)
    hot_keys = HotKeys.measure(rows, group_by)
    hot_rows, other_rows = hot_keys.split(rows, group_by) if hot_keys else (None, rows)
    result = with_running_aggregates(
        other_rows, group_by, order_by, sums, maxima, large_groups=False
    )
    return (
        result.unionByName(
            with_running_aggregates(hot_rows, group_by, order_by, sums, maxima)
        )
        if hot_keys
        else result
    )


def _preceding_row_aggregates(
    group_by: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: F.coalesce(F.sum(expr).over(window), F.lit(0))
            for name, expr in sums.items()
        },
        **{name: F.max(expr).over(window) for name, expr in maxima.items()},
    }


def _compute_slice_offsets(
    sliced: DataFrame,
    group_by: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Return one row per slice with the aggregates carried over from preceding slices.

    Only the last group in a slice can continue into the next slice.
    """
    last_groups = (
        sliced.groupBy(_SLICE_COL, *group_by)
        .agg(
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
            *(F.max(expr).alias(name) for name, expr in maxima.items()),
        )
        .groupBy(_SLICE_COL)
        .agg(F.max(F.struct(*group_by, *sums, *maxima)).alias("last"))
        .select(_SLICE_COL, "last.*")
        .repartition(1)
    )
    running_window = Window.partitionBy(*group_by).orderBy(_SLICE_COL)
    dtypes = dict(last_groups.dtypes)
    offset = F.struct(
        *(
            F.sum(name).over(running_window).cast(dtypes[name]).alias(name)
            for name in sums
        ),
        *(F.max(name).over(running_window).alias(name) for name in maxima),
    )
    next_slice = F.lead(_SLICE_COL).over(Window.orderBy(_SLICE_COL))
    return last_groups.select(
        *group_by, offset.alias("_carried"), next_slice.alias(_SLICE_COL)
    )
