"""Stateful operators shared by the streaming jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyHistory:
    """Tracks per-key state so that each batch can see the history of its keys.

    `earlier` maps column names to SQL predicates; each column is true if a row in an earlier batch
    matched. `overall` maps column names to SQL aggregates over all rows, including this batch's.

    The state store keeps the ID of the first batch that matched each predicate. As a result, each
    batch is read and shuffled once, batches are distinguished without a clock, and duplicate rows
    are combined before the shuffle.
    """

    key: Sequence[str]
    earlier: Mapping[str, str]
    overall: Mapping[str, str]

    def track(self, stream: DataFrame) -> DataFrame:
        """Return the per-key state stream for `touched`. It must be written in update mode."""
        batch_id = _current_batch_id(stream.sparkSession)
        grouped = stream.withColumn("batch_id", batch_id).groupBy(*self.key)
        first_seen = {
            name: f"min(if({predicate}, batch_id, NULL))"
            for name, predicate in self.earlier.items()
        }
        aggregates = (
            F.expr(sql).alias(name)
            for name, sql in {**first_seen, **self.overall}.items()
        )
        return grouped.agg(*aggregates).withColumn("batch_id", batch_id)

    def touched(self, state_df: DataFrame) -> DataFrame:
        """Return one row per key in the batch, with the `earlier` and `overall` columns.

        `state_df` is the stream returned by `track`, or one of its batches.
        """
        earlier_flags = (
            f"coalesce({name} < batch_id, false) AS {name}" for name in self.earlier
        )
        return state_df.selectExpr(*self.key, *earlier_flags, *self.overall)


class StreamDeduplicator(KeyHistory):
    """Emits each key once, in its first batch, keeping the row that sorts first by `columns`.

    `dropDuplicates` would keep an arbitrary row and shuffle every duplicate.
    """

    def __init__(self, key: Sequence[str], columns: Sequence[str]):
        super().__init__(
            key, {"seen": "true"}, {"least": f"min(struct({', '.join(columns)}))"}
        )

    def touched(self, state_df: DataFrame) -> DataFrame:
        return super().touched(state_df).filter("NOT seen").select(*self.key, "least.*")


def _current_batch_id(spark: SparkSession) -> Column:
    """Return the current micro-batch ID as a column. The ID is stable across retries.

    Spark exposes it to tasks but not as a SQL function, so a scalar subquery reads it once per batch.
    """

    @F.udf("int", useArrow=False)
    def batch_id() -> int:
        return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))

    return spark.range(1, numPartitions=1).select(batch_id()).scalar()
