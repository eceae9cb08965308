"""Multilevel graph coarsening, using a `(node, label)` mapping for each level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.scaling.skew import HotKeys


def coarsen(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the endpoints `a` and `b` of materialized edges with their labels."""
    coarsened = edges
    for endpoint in ("a", "b"):
        coarsened = _relabel(
            coarsened, endpoint, labels, HotKeys.measure(edges, [endpoint])
        )
    return coarsened


def compose_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each node of the first level to its final label.

    Levels are joined from smallest to largest, so the largest is read only once.
    """
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        labels = _relabel(level, "label", labels, HotKeys.measure(level, ["label"]))
    return labels


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    labelled = hot_keys.join(df, labels.toDF(column, "new_label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )
