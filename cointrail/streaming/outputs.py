"""Streaming ingestion of the output dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cointrail.ledger import OUTPOINT_KEY
from cointrail.sources.dumps import ARRIVAL_ORDER, OUTPUT_DUMP, REJECTED_SCHEMA
from cointrail.sources.versioned import PlainTable
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob
from cointrail.streaming.state import StreamDeduplicator

_OUTPUTS_SCHEMA = """
    tx_hash string, n int, value_btc decimal(16,8), address string,
    line_id bigint, arrived_at timestamp
"""
_OUTPUT_DEDUPLICATOR = StreamDeduplicator(
    OUTPOINT_KEY, [*ARRIVAL_ORDER, "value_btc", "address"]
)


class OutputLoader(StreamJob):
    """Writes the first well-formed line for each outpoint to an append-only table."""

    tables = ("dump_vout",)
    has_large_state = True
    needs_line_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._outputs = PlainTable(spark, f"{folder}/outputs", _OUTPUTS_SCHEMA)

    def result(self) -> DataFrame:
        return self._outputs.read()

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their rejection reasons."""
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        lines = inbox.stream("dump_vout")
        outputs = _OUTPUT_DEDUPLICATOR.track(OUTPUT_DUMP.parse(lines))
        return {
            "outputs": self._each_batch(outputs, self._append_new, "update"),
            "quarantine": self._side_table(OUTPUT_DUMP.rejected(lines), "quarantine"),
        }

    def _append_new(self, batch: DataFrame, batch_id: int) -> None:
        self._outputs.append(_OUTPUT_DEDUPLICATOR.touched(batch), batch_id)
