"""Streaming transaction counts over the transaction dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cointrail.functions import dates
from cointrail.operators.activity import count_by_month
from cointrail.sources.dumps import TRANSACTION_DUMP
from cointrail.sources.tables import TRANSACTIONS_SCHEMA
from cointrail.sources.versioned import PlainTable
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob

WINDOW_DAYS = 7
ALLOWED_LATENESS_S = 3 * dates.SECONDS_PER_DAY


class MonthlyCounts(StreamJob):
    """Counts transactions per month. State is one row per month, so late data is never dropped."""

    tables = ("dump_tx",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = PlainTable(
            spark, f"{folder}/counts", "month_label string, tx_count bigint"
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        counts = count_by_month(TRANSACTION_DUMP.parse(inbox.stream("dump_tx")))
        labelled = dates.label_months(counts)
        return {"counts": self._each_batch(labelled, self._counts.replace, "complete")}


class SlidingCounts(StreamJob):
    """Counts transactions in seven-day sliding windows that start at each UTC midnight.

    A line is counted if it arrives within three days after its event time; the rest go to
    `untimely_lines`. Lateness is computed per line rather than by a watermark, so files can be
    read in any order and at any rate. The state is one count per calendar day. A window is
    final once the files up to three days after its end have been read.
    """

    tables = ("dump_tx",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = PlainTable(
            spark, f"{folder}/counts", "first_date date, tx_count bigint"
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def untimely_lines(self) -> DataFrame:
        """Return the well-formed lines that arrived too late or before their event time."""
        schema = f"line_id bigint, {TRANSACTIONS_SCHEMA}, arrived_at timestamp"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/untimely")

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        lines = TRANSACTION_DUMP.parse(inbox.stream("dump_tx"))
        delay_s = F.unix_micros("arrived_at").cast("decimal(20,0)") / 1_000_000 - F.col(
            "epoch_s"
        )
        is_on_time = delay_s.between(0, ALLOWED_LATENESS_S)
        daily_counts = (
            lines.filter(is_on_time)
            .groupBy(dates.to_utc_date(F.col("epoch_s")).alias("date"))
            .count()
        )
        return {
            "counts": self._each_batch(daily_counts, self._store, "complete"),
            "untimely": self._side_table(lines.filter(~is_on_time), "untimely"),
        }

    def _store(self, daily_counts: DataFrame, batch_id: int) -> None:
        window_counts = (
            daily_counts.withColumn("age", F.explode(F.lit(list(range(WINDOW_DAYS)))))
            .groupBy(F.date_sub("date", "age").alias("first_date"))
            .agg(F.sum("count").alias("tx_count"))
        )
        self._counts.replace(window_counts, batch_id)
