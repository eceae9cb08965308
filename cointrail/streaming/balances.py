"""Address balances, updated incrementally from the output and input streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cointrail.functions.amounts import total
from cointrail.ledger import ADDRESS_KEY, OUTPOINT_KEY, PREVOUT_KEY
from cointrail.sources.scratch import materialize
from cointrail.sources.versioned import KeyedTable
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob
from cointrail.streaming.state import KeyHistory

_BALANCES_SCHEMA = """
    address string, receipt_count bigint, received_btc decimal(26,8),
    unspent_count bigint, balance_btc decimal(26,8)
"""
_OUTPOINT_HISTORY = KeyHistory(
    OUTPOINT_KEY,
    earlier={"was_paid": "value_btc IS NOT NULL", "was_spent": "value_btc IS NULL"},
    overall={
        "value_btc": "max(value_btc)",
        "address": "max(address)",
        "is_spent": "any(value_btc IS NULL)",
    },
)


class AddressBalances(StreamJob):
    """Tracks receipts and unspent outputs per address, tolerating out-of-order and duplicate rows.

    The state records when each output was first seen and spent. It is keyed by outpoint, so a hot
    address is spread across all state partitions. Each batch derives its deltas from that state,
    aggregates only those deltas by address and adds them to the stored balances.
    """

    tables = ("ledger_vout", "ledger_vin")
    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._balances = KeyedTable(
            spark, f"{folder}/balances", _BALANCES_SCHEMA, ADDRESS_KEY, ADDRESS_KEY
        )

    def result(self) -> DataFrame:
        return self._balances.read()

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        spends = (
            inbox.stream("ledger_vin").select(*PREVOUT_KEY).dropna().toDF(*OUTPOINT_KEY)
        )
        events = inbox.stream("ledger_vout").unionByName(
            spends, allowMissingColumns=True
        )
        deltas = _compute_balance_deltas(
            _OUTPOINT_HISTORY.touched(_OUTPOINT_HISTORY.track(events))
        )
        return {"balances": self._each_batch(deltas, self._update, "update")}

    def _update(self, deltas: DataFrame, batch_id: int) -> None:
        address_deltas = deltas.groupBy("address").agg(
            F.sum("received").alias("receipt_count"),
            total(F.expr("received * value_btc")).alias("received_btc"),
            F.sum("held").alias("unspent_count"),
            total(F.expr("held * value_btc")).alias("balance_btc"),
        )
        self._balances.increment(materialize(address_deltas), batch_id)


def _compute_balance_deltas(outpoints: DataFrame) -> DataFrame:
    """Return each outpoint's change to its address's `received` and `held` (unspent) counts."""
    return (
        outpoints.filter("address IS NOT NULL")
        .selectExpr(
            "address",
            "value_btc",
            "int(NOT was_paid) AS received",
            "int(NOT is_spent) - int(was_paid AND NOT was_spent) AS held",
        )
        .filter("received != 0 OR held != 0")
    )
