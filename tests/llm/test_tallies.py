"""Test distributed aggregation over hashed cells against a local NumPy reduction."""

from operator import itemgetter

import numpy as np
import pytest

from cointrail.llm.tallies import aggregate_cells

REDUCE_UFUNCS = (np.add, np.minimum, np.maximum)


@pytest.mark.parametrize("which", range(len(REDUCE_UFUNCS)))
def test_aggregates_cells_across_partitions(spark, which):
    def generate_entries(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield values % 100, values, values, values

    actual = aggregate_cells(
        spark.range(-500, 1_000, 1, 37),
        generate_entries,
        100,
        REDUCE_UFUNCS,
        itemgetter(which),
    )
    assert (
        actual.tolist()
        == REDUCE_UFUNCS[which].reduce(np.arange(-500, 1_000).reshape(-1, 100)).tolist()
    )


def test_empty_input_returns_zero_counts(spark):
    assert aggregate_cells(spark.range(0), lambda batches: iter(()), 3).tolist() == [
        0,
        0,
        0,
    ]
