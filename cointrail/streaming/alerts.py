"""Streaming alerts for spends from watched addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cointrail.ledger import OUTPOINT_KEY
from cointrail.operators import hops
from cointrail.scaling.skew import lookup_join
from cointrail.sources.dumps import INPUT_DUMP, OUTPUT_DUMP
from cointrail.sources.scratch import materialize_if_large
from cointrail.sources.versioned import KeyedTable, PlainTable
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob

MATCH_WINDOW_HOURS = 720

_ALERT_COLS = ["target", "tx_hash", "n", "value_btc", "spending_tx"]
_COIN_SCHEMA = "target string, tx_hash string, n int, value_btc decimal(16,8)"
_SPENDS_SCHEMA = "tx_hash string, n int, spending_tx string, spent_at timestamp"
_ALERTS_SCHEMA = f"{_COIN_SCHEMA}, spending_tx string, alerted_at timestamp"


class SpendAlerts(StreamJob):
    """Emit one alert per spend of a target's output, if both records arrive within 30 days.

    Either record may arrive first, and files may be processed out of order, so the job uses no
    watermark or streaming state. Records are stored in two tables instead. Each micro-batch joins
    its inputs to the watched outputs, and reads stored inputs only for its own watched outputs.

    Each alert is inserted once. Its `alerted_at` moves earlier only if an older file is read later.
    """

    tables = ("dump_vout", "dump_vin")

    def __init__(self, spark: SparkSession, folder: str, targets: hops.Targets):
        super().__init__(spark, folder)
        self._targets = targets
        self._coins = PlainTable(
            spark, f"{folder}/coins", f"{_COIN_SCHEMA}, paid_at timestamp", OUTPOINT_KEY
        )
        self._spends = PlainTable(
            spark, f"{folder}/spends", _SPENDS_SCHEMA, OUTPOINT_KEY
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, _ALERT_COLS, OUTPOINT_KEY
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        watched_outputs = hops.filter_outputs_to(
            OUTPUT_DUMP.parse(inbox.stream("dump_vout")), self._targets
        )
        coins = watched_outputs.selectExpr(
            "address AS target", *OUTPOINT_KEY, "value_btc", "arrived_at AS paid_at"
        )
        spends = INPUT_DUMP.parse(inbox.stream("dump_vin")).selectExpr(
            "prev_tx AS tx_hash", "prev_n AS n", "spending_tx", "arrived_at AS spent_at"
        )
        events = coins.unionByName(spends.dropna(), allowMissingColumns=True)
        return {"alerts": self._each_batch(events, self._raise_new)}

    def _raise_new(self, batch_df: DataFrame, batch_id: int) -> None:
        coins, spends = (
            batch_df.select(*table.schema.names).dropna()
            for table in (self._coins, self._spends)
        )
        self._coins.append(coins.distinct(), batch_id)
        matches = lookup_join(
            self._spends.read_around(coins), coins.distinct(), OUTPOINT_KEY
        ).unionByName(
            lookup_join(spends, self._coins.read_around(spends), OUTPOINT_KEY)
        )
        gap_micros = F.abs(F.unix_micros("spent_at") - F.unix_micros("paid_at"))
        alerts = materialize_if_large(
            matches.filter(gap_micros <= MATCH_WINDOW_HOURS * 3_600 * 1_000_000)
            .groupBy(*_ALERT_COLS)
            .agg(F.min(F.greatest("paid_at", "spent_at")).alias("alerted_at"))
        )
        existing_alerts = self._alerts.read_around(alerts).withColumnRenamed(
            "alerted_at", "raised_at"
        )
        upserts = alerts.join(existing_alerts, _ALERT_COLS, "left").filter(
            "raised_at IS NULL OR alerted_at < raised_at"
        )
        self._alerts.merge(upserts, batch_id=batch_id)
        self._spends.append(spends.distinct(), batch_id)
