"""Detect bursts of payments to one address, such as a donation drive or a ransomware campaign."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cointrail.functions.amounts import total
from cointrail.functions.dates import SECONDS_PER_DAY
from cointrail.ledger import ADDRESS_KEY, OUTPOINT_KEY, TX_KEY, Ledger
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import estimate_input_rows, materialize
from cointrail.sources.versioned import KeyedTable, PlainTable
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob
from cointrail.streaming.state import StreamDeduplicator

SESSION_GAP_S = SECONDS_PER_DAY
MIN_RECEIPTS = 3

_OUTPUT_DEDUPLICATOR = StreamDeduplicator(OUTPOINT_KEY, ["value_btc", "address"])
_BURST_KEYS = ["address", "first_s"]
_BURSTS_SCHEMA = """
    address string, first_s bigint, last_s bigint, receipt_count bigint, received_btc decimal(26,8)
"""


class PaymentBursts(StreamJob):
    """Finds sessions of at least three outputs to an address, with gaps of less than a day.

    Late outputs are never dropped and can merge two sessions, so shorter sessions are stored too.
    Spark's session windows would need a watermark and process a hot address in a single task.
    Instead, outputs are pre-aggregated by address and day, then merged into sessions.

    The first batch stores the timestamps of the static `transactions` table in a layout that lets
    later batches read only the ones they need.
    """

    tables = ("ledger_vout",)
    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str, transactions: DataFrame):
        super().__init__(spark, folder)
        self._ledger = Ledger.of(transactions=transactions)
        self._times = PlainTable(
            spark, f"{folder}/times", "tx_hash string, epoch_s bigint", TX_KEY
        )
        self._runs = KeyedTable(
            spark, f"{folder}/bursts", _BURSTS_SCHEMA, _BURST_KEYS, ADDRESS_KEY
        )

    def result(self) -> DataFrame:
        return self._runs.read().filter(F.col("receipt_count") >= MIN_RECEIPTS)

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        outputs = inbox.stream("ledger_vout").filter("address IS NOT NULL")
        new_outputs = _OUTPUT_DEDUPLICATOR.touched(_OUTPUT_DEDUPLICATOR.track(outputs))
        return {"bursts": self._each_batch(new_outputs, self._update, "update")}

    def _update(self, outputs: DataFrame, batch_id: int) -> None:
        if not self._times.exists():
            all_times = self._ledger.times
            self._times.replace(all_times, expected_rows=estimate_input_rows(all_times))
        times = self._times.narrowed_to(outputs, TX_KEY)
        receipts = lookup_join(outputs, times, TX_KEY).selectExpr(
            "address",
            "epoch_s AS first_s",
            "epoch_s AS last_s",
            "1L AS receipt_count",
            "value_btc AS received_btc",
        )
        # Outputs in the same gap-sized time bucket always belong to the same session.
        new_sessions = materialize(
            _combined(receipts, F.expr(f"first_s DIV {SESSION_GAP_S}"))
        )
        changes = _merge_sessions(
            new_sessions, self._runs.narrowed_to(new_sessions, ADDRESS_KEY)
        )
        self._runs.merge(
            changes, F.col("is_absorbed"), batch_id, estimate_input_rows(new_sessions)
        )


def _merge_sessions(new_sessions: DataFrame, stored_sessions: DataFrame) -> DataFrame:
    """Merge an address's sessions that overlap or are less than the session gap apart.

    Returns only the changes: merged sessions that include any of `new_sessions`, and stored
    sessions that were merged into an earlier one, flagged with `is_absorbed`.
    """
    sessions = new_sessions.withColumn("is_new", F.lit(True)).unionByName(
        stored_sessions.withColumn("is_new", F.lit(False))
    )
    # On equal start times the stored session sorts first, so it is extended rather than absorbed.
    ordered_window = Window.partitionBy("address").orderBy("first_s", "is_new")
    address_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_end_s = F.max("last_s").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.select(
        "*",
        F.coalesce(F.col("first_s") - prev_end_s < SESSION_GAP_S, F.lit(False)).alias(
            "is_absorbed"
        ),
        F.bool_or("is_new").over(address_window).alias("is_paid"),
    )
    session_id = F.count_if(~F.col("is_absorbed")).over(ordered_window)
    session_window = Window.partitionBy("address", "run_no")
    return (
        flagged.filter("is_paid")
        .withColumn("run_no", session_id)
        .withColumns(
            {
                "last_s": F.max("last_s").over(session_window),
                "receipt_count": F.sum("receipt_count").over(session_window),
                "received_btc": F.sum("received_btc").over(session_window),
                "has_new": F.bool_or("is_new").over(session_window),
            }
        )
        .filter("if(is_absorbed, NOT is_new, has_new)")
    )


def _combined(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.groupBy("address", group_key.alias("group"))
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.sum("receipt_count").alias("receipt_count"),
            total("received_btc").alias("received_btc"),
        )
        .drop("group")
    )
