"""Persisted tables that are initialized from the ledger history and updated from incremental dumps.

Every `merge` is idempotent and safe to retry after a partial failure. Merging batches one at a time
gives the same result as merging them together. A merge writes only the rows that it changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.ledger import OUTPOINT_KEY, TX_KEY, Ledger
from cointrail.operators import coins
from cointrail.sources.dumps import ARRIVAL_ORDER
from cointrail.sources.scratch import materialize_if_large
from cointrail.sources.versioned import KeyedTable, PlainTable


class UpsertTable:
    """A table with one row per key, where the latest dump line overrides the historical row.

    Each row stores the arrival order of its source line, so an old batch never overwrites a newer
    one, and its historical values, so `read` can report the outcome without diffing two versions.
    """

    def __init__(self, folder: str, history: DataFrame, key: Sequence[str]):
        """Open the table, initializing it from `history` (one row per key) if it doesn't exist."""
        self.key = list(key)
        self._values = [name for name in history.columns if name not in key]
        initial_rows = history.select(
            *self.key,
            *self._values,
            F.lit(None)
            .cast("struct<arrived_at: timestamp, line_id: bigint>")
            .alias("line"),
            F.when(F.lit(False), F.struct(*self._values)).alias("original"),
        )
        self._table = KeyedTable(history.sparkSession, folder, initial_rows.schema, key)
        if not self._table.exists():
            self._table.replace(initial_rows)

    def merge(self, lines: DataFrame) -> None:
        """Upsert parsed dump lines."""
        self.apply(self.last_lines(lines))

    def last_lines(self, lines: DataFrame) -> DataFrame:
        """Deduplicate to the latest line per key, with its arrival order in the `line` column."""
        latest_struct = F.max(
            F.struct(F.struct(*ARRIVAL_ORDER).alias("line"), *self._values)
        )
        latest_lines = (
            lines.groupBy(*self.key)
            .agg(latest_struct.alias("last"))
            .select(*self.key, "last.*")
        )
        return materialize_if_large(latest_lines)

    def apply(self, incoming: DataFrame, deletes: DataFrame | None = None) -> None:
        """Upsert new or more recent rows from `last_lines`, and remove the keys in `deletes`."""
        existing = self.revisions().selectExpr(
            *self.key, "line AS stored_line", "original"
        )
        matched = existing.join(incoming, self.key, "left_semi")
        upserts = incoming.join(matched, self.key, "left")
        self._table.merge(
            upserts.filter("stored_line IS NULL OR stored_line < line"), deletes
        )

    def revisions(self) -> DataFrame:
        """Return all rows with their historical values as `original` (null for inserted keys)."""
        original = F.when(F.isnull("line"), F.struct(*self._values)).otherwise(
            F.col("original")
        )
        return self._table.read().withColumn("original", original)

    def read(self) -> DataFrame:
        """Return all rows, marked `inserted`, `updated` or `unchanged` relative to the history."""
        outcome = (
            F.when(F.isnull("original"), "inserted")
            .when(F.col("original").eqNullSafe(F.struct(*self._values)), "unchanged")
            .otherwise("updated")
        )
        return self.revisions().select(
            *self.key, *self._values, outcome.alias("outcome")
        )


def transaction_table(folder: str, history: Ledger) -> UpsertTable:
    """Open the transaction table, keyed by hash. History is deduplicated by latest block."""
    latest_row = F.max(
        F.struct("epoch_s", "block_hash", "in_count", "out_count")
    ).alias("row")
    transactions = history.transaction_rows.groupBy(*TX_KEY).agg(latest_row)
    transactions = transactions.select(
        *TX_KEY, "row.block_hash", "row.epoch_s", "row.in_count", "row.out_count"
    )
    return UpsertTable(folder, transactions, TX_KEY)


def output_table(folder: str, history: Ledger) -> UpsertTable:
    """Open the output table, keyed by outpoint."""
    return UpsertTable(folder, history.coins, OUTPOINT_KEY)


class InputTable:
    """Distinct inputs, each with an `added_at` timestamp (null for historical inputs)."""

    _INPUT = ("spending_tx", "prev_tx", "prev_n")

    def __init__(self, folder: str, history: Ledger):
        spark = history.input_rows.sparkSession
        schema = "spending_tx string, prev_tx string, prev_n int, added_at timestamp"
        self._table = PlainTable(spark, folder, schema)
        if not self._table.exists():
            inputs = history.input_rows.distinct().toDF(*self._INPUT)
            self._table.append(
                inputs.withColumn("added_at", F.lit(None).cast("timestamp"))
            )

    def merge(self, lines: DataFrame) -> None:
        """Append new inputs from parsed dump lines, deduplicating with null-safe equality."""
        incoming = materialize_if_large(
            lines.groupBy(*self._INPUT).agg(F.min("arrived_at").alias("added_at"))
        )
        self._table.append_absent(incoming, self._INPUT)

    def read(self) -> DataFrame:
        return self._table.read()


class UnspentTable:
    """The UTXO set. Spent outpoints are tracked so that redelivered outputs aren't reinserted."""

    def __init__(self, folder: str, history: Ledger):
        spark = history.input_rows.sparkSession
        self._unspent = UpsertTable(
            f"{folder}/unspent", coins.get_unspent_outputs(history), OUTPOINT_KEY
        )
        self._spent = PlainTable(spark, f"{folder}/spent", "tx_hash string, n int")
        if not self._spent.exists():
            self._spent.append(history.spent_outpoints)

    def merge(self, output_lines: DataFrame, input_lines: DataFrame) -> None:
        """Upsert outputs from parsed dump lines, and delete those spent by the inputs."""
        newly_spent = materialize_if_large(
            Ledger.of(inputs=input_lines).spent_outpoints
        )
        self._spent.append_absent(newly_spent, OUTPOINT_KEY)
        outputs = self._unspent.last_lines(output_lines)
        self._unspent.apply(
            self._spent.absent(outputs, OUTPOINT_KEY), deletes=newly_spent
        )

    def read(self) -> DataFrame:
        return self._unspent.read().drop("outcome")


class MonthlyCountTable:
    """Distinct transaction counts per month, backed by a transaction-to-month index."""

    def __init__(self, folder: str, history: Ledger):
        months = history.times.transform(dates.with_month).select(*TX_KEY, "month")
        self._index = UpsertTable(f"{folder}/months", months, TX_KEY)
        schema = "month_label string, count_before bigint, count_after bigint"
        self._counts = KeyedTable(
            months.sparkSession, f"{folder}/counts", schema, ["month_label"]
        )
        if not self._counts.exists():
            counts = (
                self._index.read()
                .groupBy("month")
                .count()
                .transform(dates.label_months)
            )
            self._counts.replace(
                counts.selectExpr(
                    "month_label", "count AS count_before", "count AS count_after"
                )
            )

    def merge(self, lines: DataFrame) -> None:
        """Update counts from parsed dump lines, reassigning transactions whose month changed."""
        valid_lines = lines.filter(dates.is_block_time(F.col("epoch_s")))
        self._index.merge(valid_lines.transform(dates.with_month))
        # Derive the deltas from the stored index, so a failure between the two writes loses none.
        count_deltas = (
            self._index.revisions()
            .filter("line IS NOT NULL")
            .selectExpr("stack(2, month, 1, original.month, -1) AS (month, move)")
            .dropna()
            .groupBy("month")
            .agg(F.sum("move").alias("move"))
            .transform(dates.label_months)
        )
        self._counts.merge(
            self._counts.read()
            .join(count_deltas, "month_label", "full")
            .fillna(0)
            .filter("count_after != count_before + move")
            .withColumn("count_after", F.expr("count_before + move"))
        )

    def read(self) -> DataFrame:
        """Return each month's historical (`count_before`) and current (`count_after`) count."""
        return self._counts.read().filter("count_before > 0 OR count_after > 0")
