"""Aggregate corpus statistics into a fixed number of hash buckets (cells).

Each task computes partial aggregates for all cells, which are then merged by stripe (a contiguous
range of cells). Shuffle size is bounded by the number of cells and cores, regardless of the number
of rows or partitions.
"""

from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cointrail.llm.runtime import Batches, map_batches

EntryGenerator = Callable[[Batches], Iterator[tuple]]

NUM_STRIPES = 64

_SCHEMA = "stripe bigint, cells binary"
_IDENTITY_VALUES = {np.add: 0, np.minimum: 2**63 - 1, np.maximum: -(2**63)}


def aggregate_cells(
    df: DataFrame,
    entries: EntryGenerator,
    size: int,
    folds: tuple[np.ufunc, ...] = (np.add,),
    finalize: Callable[[np.ndarray], np.ndarray] = itemgetter(0),
) -> np.ndarray:
    """Aggregate `df` into `size` cells and return one integer per cell.

    `entries` yields cell indices and, for each reducer in `folds`, the values to aggregate into
    them. `finalize` computes the results for a range of cells from a matrix with one row per reducer.
    """

    def merge_stripes(stripes: pa.Table) -> pa.Table:
        partials = [
            np.frombuffer(cells.as_buffer(), np.int64) for cells in stripes["cells"]
        ]
        by_reducer = np.hsplit(np.stack(partials), len(folds))
        cells = finalize(
            np.stack([reducer.reduce(part) for reducer, part in zip(folds, by_reducer)])
        )
        return pa.table({"stripe": stripes["stripe"][:1], "cells": [cells.tobytes()]})

    coalesced = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    stripes = map_batches(
        coalesced, partial(_aggregate_partition, entries, size, folds), _SCHEMA
    )
    merged = sorted(
        stripes.groupBy("stripe").applyInArrow(merge_stripes, _SCHEMA).collect()
    )
    if not merged:
        return finalize(_init_accumulators(size, folds))
    return np.concatenate([np.frombuffer(stripe.cells, np.int64) for stripe in merged])


def _init_accumulators(size: int, folds: tuple[np.ufunc, ...]) -> np.ndarray:
    return np.repeat([[_IDENTITY_VALUES[reducer]] for reducer in folds], size, axis=1)


def _aggregate_partition(
    entries: EntryGenerator, size: int, folds: tuple[np.ufunc, ...], batches: Batches
) -> Batches:
    accumulators = _init_accumulators(size, folds)
    for cell_indices, *values_by_reducer in entries(batches):
        for reducer, acc, values in zip(folds, accumulators, values_by_reducer):
            reducer.at(acc, cell_indices, values)
    for stripe, part in enumerate(
        np.array_split(accumulators, min(NUM_STRIPES, size), axis=1)
    ):
        yield pa.record_batch({"stripe": [stripe], "cells": [part.tobytes()]})
