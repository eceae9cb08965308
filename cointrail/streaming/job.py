"""Base class for streaming jobs: checkpoints, triggers and idempotent batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cointrail.session import default_settings
from cointrail.sources import scratch
from cointrail.streaming.inbox import Inbox

BatchHandler = Callable[..., None]

# State that grows with the ledger is kept on disk rather than on the executor heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoints and tables under `folder`, on shared storage.

    Restarting with the same folder resumes from the checkpoint. Spark then retries the
    unfinished batch, and each table skips batches it has already committed.
    """

    tables: tuple[str, ...]
    has_large_state = False
    needs_line_order = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last completed batch."""

    @abstractmethod
    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no checkpoint or trigger configured."""

    def start(self, inbox: Inbox, interval: str | None = None) -> list[StreamingQuery]:
        """Start polling for new files every `interval` (e.g. `1 minute`), or once if omitted."""
        if inbox.text and self.needs_line_order:
            raise ValueError(
                "this job needs numbered lines: deliver the text files as Parquet"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            # No output waits on a watermark, so state eviction can wait for the next non-empty batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # State partitions are never coalesced, and each adds overhead to every batch.
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
            **(_LARGE_STATE_SETTINGS if self.has_large_state else {}),
        }
        with default_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self._writers(inbox).items()
            ]

    def run(self, inbox: Inbox, interval: str | None = None) -> None:
        """Start the job and await termination. If any query fails, stop them all."""
        queries = self.start(inbox, interval)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _each_batch(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        metrics: Sequence[Column] = (),
    ) -> DataStreamWriter:
        """Return a `foreachBatch` writer that passes each batch and its ID to `handler`.

        The batch is materialized first, so stateful operators run exactly once whether `handler`
        reads the batch several times or skips it, and joins are planned using its actual size.
        `metrics` are named aggregates, computed in the same pass and passed as keyword arguments.
        """

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch.scope(self.spark):
                batch_path = scratch.new_scoped_path(self.spark)
                observation = Observation()
                if metrics:
                    batch = batch.observe(observation, *metrics)
                batch.write.parquet(batch_path)
                observed = observation.get if metrics else {}
                handler(
                    self.spark.read.schema(batch.schema).parquet(batch_path),
                    batch_id,
                    **observed,
                )

        return stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)

    def _side_table(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the Parquet directory `name`."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
