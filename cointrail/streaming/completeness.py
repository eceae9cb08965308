"""Track transaction completeness across the three dumps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cointrail.ledger import PREVOUT_KEY, TX_KEY
from cointrail.scaling.skew import lookup_join
from cointrail.sources.dumps import (
    ARRIVAL_ORDER,
    INPUT_DUMP,
    OUTPUT_DUMP,
    TRANSACTION_DUMP,
)
from cointrail.sources.versioned import KeyedTable, PlainTable
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob

_TX_EVENTS_SCHEMA = """
    tx_hash string, kind string, prev_tx string, position int, arrived_at timestamp,
    declared struct<arrived_at: timestamp, line_id: bigint, in_count: int, out_count: int>
"""
_STATUS_SCHEMA = (
    "tx_hash string, inputs_seen bigint, outputs_seen bigint, completed_at timestamp"
)


class TransactionStatus(StreamJob):
    """Tracks the inputs seen, outputs seen and completion time of each declared transaction.

    A transaction is declared by its first line with positive counts. Events arrive in any order and
    never expire, so they are stored in a table from which each batch reads the affected transactions.
    """

    tables = ("dump_tx", "dump_vout", "dump_vin")
    needs_line_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pieces = PlainTable(spark, f"{folder}/pieces", _TX_EVENTS_SCHEMA, TX_KEY)
        self._status = KeyedTable(spark, f"{folder}/status", _STATUS_SCHEMA, TX_KEY)

    def result(self) -> DataFrame:
        return self._status.read()

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        declarations = (
            TRANSACTION_DUMP.parse(inbox.stream("dump_tx"))
            .filter("in_count > 0 AND out_count > 0")
            .withColumn("declared", F.struct(*ARRIVAL_ORDER, "in_count", "out_count"))
            .selectExpr("tx_hash", "'declaration' AS kind", "arrived_at", "declared")
        )
        outputs = OUTPUT_DUMP.parse(inbox.stream("dump_vout")).selectExpr(
            "tx_hash", "'output' AS kind", "n AS position", "arrived_at"
        )
        inputs = (
            INPUT_DUMP.parse(inbox.stream("dump_vin"))
            .select("spending_tx", F.lit("input"), *PREVOUT_KEY, "arrived_at")
            .toDF("tx_hash", "kind", "prev_tx", "position", "arrived_at")
        )
        events = declarations.unionByName(
            outputs, allowMissingColumns=True
        ).unionByName(inputs, allowMissingColumns=True)
        return {"status": self._each_batch(events, self._reassess)}

    def _reassess(self, events: DataFrame, batch_id: int) -> None:
        self._pieces.append(_deduplicate_events(events), batch_id)
        history = lookup_join(
            self._pieces.read_around(events), events.select(*TX_KEY).distinct(), TX_KEY
        )
        self._status.merge(_compute_status(history), batch_id=batch_id)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*TX_KEY, "kind", "prev_tx", "position").agg(
        F.min("arrived_at").alias("arrived_at"), F.min("declared").alias("declared")
    )


def _compute_status(events: DataFrame) -> DataFrame:
    # Pre-aggregate so the window sees one row per delivery, however many events a transaction has.
    delivery_counts = (
        _deduplicate_events(events)
        .groupBy(*TX_KEY, "arrived_at")
        .agg(
            F.expr("count_if(kind = 'input') AS inputs"),
            F.expr("count_if(kind = 'output') AS outputs"),
            F.min("declared").alias("declared"),
        )
    )

    def cumulative(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy(*TX_KEY).orderBy("arrived_at"))

    is_complete = F.expr(
        "inputs >= declared.in_count AND outputs >= declared.out_count"
    )
    return (
        delivery_counts.withColumns(
            {
                "inputs": cumulative(F.sum("inputs")),
                "outputs": cumulative(F.sum("outputs")),
                "declared": cumulative(F.min("declared")),
            }
        )
        .filter("declared IS NOT NULL")
        .groupBy(*TX_KEY)
        .agg(
            F.max("inputs").alias("inputs_seen"),
            F.max("outputs").alias("outputs_seen"),
            F.min(F.when(is_complete, F.col("arrived_at"))).alias("completed_at"),
        )
    )
