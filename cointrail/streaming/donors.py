"""Top donors to an address, updated incrementally from the output and input streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cointrail.functions.amounts import total
from cointrail.ledger import ADDRESS_KEY, PREVOUT_KEY, TX_KEY, as_prevouts
from cointrail.operators import hops
from cointrail.scaling.ordering import top_k
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import (
    estimate_input_rows,
    materialize,
    materialize_with_metric,
)
from cointrail.sources.versioned import KeyedTable, PlainTable
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob

_TX_SCHEMA = "tx_hash string"
_PREVOUT_SCHEMA = "prev_tx string, prev_n int"
_TOTALS_SCHEMA = "address string, total_btc decimal(26,8)"


class TopDonors(StreamJob):
    """Ranks the top donors to an address by gross input value, matching the batch ranking.

    Rows never expire and duplicates are counted, so a stream-stream join would fan out on duplicate
    keys. Instead, payments to the target are counted per transaction and joined to its inputs,
    which are then counted per outpoint and joined to the outputs they spend.
    """

    tables = ("ledger_vout", "ledger_vin")

    def __init__(self, spark: SparkSession, folder: str, target: str, k: int = 10):
        super().__init__(spark, folder)
        self._target = target
        self._k = k
        self._inputs = _IncrementalJoin(
            spark, f"{folder}/inputs", TX_KEY, _TX_SCHEMA, _PREVOUT_SCHEMA
        )
        source_schema = "value_btc decimal(16,8), address string"
        self._sources = _IncrementalJoin(
            spark, f"{folder}/sources", PREVOUT_KEY, _PREVOUT_SCHEMA, source_schema
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, ADDRESS_KEY, ADDRESS_KEY
        )
        self._ranking = PlainTable(
            spark, f"{folder}/ranking", f"rank int, {_TOTALS_SCHEMA}"
        )

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _writers(self, inbox: Inbox) -> dict[str, DataStreamWriter]:
        outputs = inbox.stream("ledger_vout").dropna()
        inputs = (
            inbox.stream("ledger_vin")
            .dropna()
            .withColumnRenamed("spending_tx", "tx_hash")
        )
        events = outputs.unionByName(inputs, allowMissingColumns=True)
        counts = [
            F.count("prev_tx").alias("input_count"),
            F.count("n").alias("output_count"),
        ]
        return {"ranking": self._each_batch(events, self._update, metrics=counts)}

    def _update(
        self, batch: DataFrame, batch_id: int, input_count: int, output_count: int
    ) -> None:
        inputs = batch.filter("prev_tx IS NOT NULL").select(*TX_KEY, *PREVOUT_KEY)
        outputs = batch.filter("prev_tx IS NULL").drop(*PREVOUT_KEY)
        payments = hops.filter_outputs_to(outputs, self._target).withColumn(
            "weight", F.lit(1)
        )
        matched_inputs = materialize(
            self._inputs.new_matches(payments, inputs, input_count, batch_id)
        )
        deltas, min_delta = materialize_with_metric(
            self._sources.new_matches(
                matched_inputs, as_prevouts(outputs), output_count, batch_id
            )
            .groupBy("address")
            .agg(total(F.expr("value_btc * weight")).alias("total_btc")),
            F.min("total_btc"),
        )
        self._totals.increment(deltas, batch_id)
        if min_delta is None:
            return
        # Unless a total decreased, only already ranked or just updated addresses can be in the top k.
        candidates = (
            self._ranking.read().select(*ADDRESS_KEY).union(deltas.select(*ADDRESS_KEY))
        )
        totals = (
            self._totals.read()
            if min_delta < 0
            else self._totals.read_around(candidates)
        )
        order_by = [F.desc("total_btc"), "address"]
        self._ranking.replace(top_k(totals, order_by, self._k), batch_id)


class _IncrementalJoin:
    """Incrementally joins weights to rows, storing both sides in tables that a batch can prune."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        join_keys: list[str],
        key_schema: str,
        value_schema: str,
    ):
        self._keys = join_keys
        self._weights = PlainTable(
            spark, f"{folder}/weights", f"{key_schema}, weight bigint", join_keys
        )
        row_schema = f"{key_schema}, {value_schema}, batch_id bigint"
        self._rows = PlainTable(spark, f"{folder}/rows", row_schema, join_keys)

    def new_matches(
        self, weights: DataFrame, rows: DataFrame, row_count: int, batch_id: int
    ) -> DataFrame:
        """Store a batch and return the newly matched rows with their `weight`:
        new rows joined to all weights, plus older rows joined to the new weights."""
        weights = materialize(self._per_key(weights))
        rows = rows.withColumn("batch_id", F.lit(batch_id))
        self._weights.append(weights, batch_id, estimate_input_rows(weights))
        self._rows.append(rows, batch_id, row_count)
        if batch_id == 0:
            return lookup_join(rows, weights, self._keys)
        all_weights = self._per_key(self._weights.read_around(rows, row_count))
        older_rows = self._rows.read_around(weights).filter(
            F.col("batch_id") < batch_id
        )
        return lookup_join(rows, all_weights, self._keys).unionByName(
            lookup_join(older_rows, weights, self._keys)
        )

    def _per_key(self, weights: DataFrame) -> DataFrame:
        return weights.groupBy(*self._keys).agg(F.sum("weight").alias("weight"))
