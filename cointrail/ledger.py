"""A coin ledger and the cleaned views that most analyses start from.

An input has no amount or address of its own. It spends the output whose outpoint `(tx_hash, n)`
equals its `(prev_tx, prev_n)`. In every view `tx_hash` is the transaction that a row belongs to,
so for an input it is the spending transaction.
"""

from collections.abc import Callable, Mapping
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cointrail.functions.amounts import total
from cointrail.functions.dates import is_block_time
from cointrail.scaling.skew import HotKeys, tiled_join
from cointrail.sources.tables import read_table

TX_KEY = ["tx_hash"]
ADDRESS_KEY = ["address"]
OUTPOINT_KEY = ["tx_hash", "n"]
PREVOUT_KEY = ["prev_tx", "prev_n"]

_HASH_COLUMNS = ("tx_hash", "spending_tx", "prev_tx")

TableReader = Callable[[str], DataFrame]


def as_prevouts(outputs: DataFrame) -> DataFrame:
    """Rename the outpoint columns to `(prev_tx, prev_n)` to match the inputs' join key."""
    return outputs.withColumnsRenamed(dict(zip(OUTPOINT_KEY, PREVOUT_KEY)))


def packed_hash(name: str) -> Column:
    """Convert a hash column to binary, decoding lowercase hex and casting any other string.

    A prefix byte identifies the encoding, so distinct strings never collide.
    """
    decoded, text = F.unhex(name), F.col(name)
    is_hex = F.lower(F.hex(decoded)) == text
    fallback = F.concat(F.lit(b"t"), text.cast("binary"))
    return F.when(is_hex, F.concat(F.lit(b"x"), decoded)).otherwise(fallback)


class LedgerSkew:
    """Hot-key statistics for each join key, measured lazily unless given in `precomputed`."""

    def __init__(
        self,
        reader: TableReader,
        precomputed: Mapping[str, HotKeys] | None = None,
        measure: Callable[[DataFrame, list[str]], HotKeys] = HotKeys.measure,
    ):
        self._read = reader
        self._measure = measure
        vars(self).update(precomputed or {})

    @cached_property
    def creators(self) -> HotKeys:
        """Hot transactions by output row count."""
        return self._measure(self._read("ledger_vout"), TX_KEY)

    @cached_property
    def addresses(self) -> HotKeys:
        """Hot addresses by output row count."""
        return self._measure(self._read("ledger_vout"), ADDRESS_KEY)

    @cached_property
    def spenders(self) -> HotKeys:
        """Hot transactions by input row count."""
        return self._measure(self._read("ledger_vin"), ["spending_tx"])

    @cached_property
    def transactions(self) -> HotKeys:
        """Hot transactions by combined input and output row count."""
        return self.creators + self.spenders

    @cached_property
    def parents(self) -> HotKeys:
        """Hot parent transactions by the number of input rows that reference them."""
        return self._measure(
            self._read("ledger_vin").dropna(subset="prev_tx"), ["prev_tx"]
        )

    @cached_property
    def prevouts(self) -> HotKeys:
        """Hot outpoints by the number of input rows that reference them."""
        return self._measure(
            self._read("ledger_vin").dropna(subset="prev_tx"), PREVOUT_KEY
        )


class Ledger:
    """Views over transactions, outputs and inputs. A table is read only when a view needs it.

    The `*_rows` views keep duplicates; all others are deduplicated. The deduplicated views assume
    that output rows with the same outpoint are exact duplicates.
    """

    def __init__(self, reader: TableReader, skew: LedgerSkew | None = None):
        self._read = cache(reader)
        self.hot = skew or LedgerSkew(self._read)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Read the ledger stored in a data directory."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def of(
        cls,
        transactions: DataFrame | None = None,
        outputs: DataFrame | None = None,
        inputs: DataFrame | None = None,
    ) -> "Ledger":
        """Create a ledger from DataFrames that match the schemas of the stored tables."""
        tables = {
            "ledger_tx": transactions,
            "ledger_vout": outputs,
            "ledger_vin": inputs,
        }

        def get_table(name: str) -> DataFrame:
            if tables[name] is None:
                raise ValueError(f"this analysis needs the {name} table")
            return tables[name]

        return cls(get_table)

    def with_outputs(self, outputs: DataFrame) -> "Ledger":
        """Return a copy with filtered or relabelled output rows, reusing the skew statistics."""
        return Ledger(
            lambda name: outputs if name == "ledger_vout" else self._read(name),
            self.hot,
        )

    def with_packed_hashes(self) -> "Ledger":
        """Return a copy with binary transaction keys of about half the size, to shrink shuffles.

        Keys are equal if and only if the hashes are. Use this for analyses that neither display
        nor sort by the hashes.
        """
        return self.with_keys(packed_hash)

    def with_keys(self, key_fn: Callable[[str], Column]) -> "Ledger":
        """Return a copy with each transaction hash column replaced by `key_fn(column)`."""

        def read_with_keys(name: str) -> DataFrame:
            df = self._read(name)
            hash_columns = (column for column in df.columns if column in _HASH_COLUMNS)
            return df.withColumns({column: key_fn(column) for column in hash_columns})

        return Ledger(read_with_keys)

    def pair_sides(self, input_side: DataFrame, output_side: DataFrame) -> DataFrame:
        """Join distinct input-side rows to distinct output-side rows on `tx_hash`."""
        return tiled_join(
            input_side, output_side, TX_KEY, (self.hot.spenders, self.hot.creators)
        )

    @cached_property
    def transaction_rows(self) -> DataFrame:
        """Raw transaction rows: `(tx_hash, block_hash, epoch_s, in_count, out_count)`."""
        return self._read("ledger_tx")

    @cached_property
    def output_rows(self) -> DataFrame:
        """Raw output rows with a non-null outpoint: `(tx_hash, n, value_btc, address)`."""
        # Joins would add this filter anyway; applying it here lets Spark reuse their shuffle.
        df = self._read("ledger_vout").filter("tx_hash IS NOT NULL AND n IS NOT NULL")
        return df.select(*OUTPOINT_KEY, "value_btc", "address")

    @cached_property
    def input_rows(self) -> DataFrame:
        """Raw input rows: `(tx_hash, prev_tx, prev_n)`. `prev_tx` is null for coinbase inputs."""
        return self._read("ledger_vin").selectExpr(
            "spending_tx AS tx_hash", *PREVOUT_KEY
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """Each transaction's earliest valid `epoch_s` and maximum `in_count` and `out_count`."""
        epoch_s = F.col("epoch_s")
        return self.transaction_rows.groupBy(*TX_KEY).agg(
            F.min(F.when(is_block_time(epoch_s), epoch_s)).alias("epoch_s"),
            F.max("in_count").alias("in_count"),
            F.max("out_count").alias("out_count"),
        )

    @cached_property
    def times(self) -> DataFrame:
        """`(tx_hash, epoch_s)` for each transaction with a valid timestamp."""
        valid_rows = self.transaction_rows.filter(is_block_time(F.col("epoch_s")))
        return valid_rows.groupBy(*TX_KEY).agg(F.min("epoch_s").alias("epoch_s"))

    @cached_property
    def addresses(self) -> DataFrame:
        """Distinct non-null `address` values across all outputs."""
        return self.output_rows.select("address").dropna().distinct()

    @cached_property
    def outputs(self) -> DataFrame:
        """Deduplicated outputs, partitioned for aggregations and joins by transaction."""
        return self.hot.creators.cluster(self.output_rows, TX_KEY).dropDuplicates(
            OUTPOINT_KEY
        )

    @cached_property
    def coins(self) -> DataFrame:
        """Deduplicated outputs, partitioned for joins by outpoint."""
        return self.hot.creators.cluster(self.output_rows, OUTPOINT_KEY).dropDuplicates(
            OUTPOINT_KEY
        )

    @cached_property
    def timed_outputs(self) -> DataFrame:
        """Outputs of transactions that have a valid timestamp, with their `epoch_s`."""
        return self.hot.creators.join(self.outputs, self.times, TX_KEY)

    @cached_property
    def inputs(self) -> DataFrame:
        """Deduplicated inputs, partitioned for aggregations and joins by transaction."""
        return self.hot.spenders.cluster(self.input_rows, TX_KEY).distinct()

    @cached_property
    def claims(self) -> DataFrame:
        """Deduplicated non-coinbase inputs, partitioned for joins by outpoint."""
        non_coinbase_inputs = self.input_rows.filter("prev_tx IS NOT NULL")
        return self.hot.prevouts.cluster(non_coinbase_inputs, PREVOUT_KEY).distinct()

    @cached_property
    def spends(self) -> DataFrame:
        """Inputs that match an output, with that output's `value_btc` and `address`."""
        return self.hot.prevouts.join(self.claims, as_prevouts(self.coins), PREVOUT_KEY)

    @cached_property
    def spent_outpoints(self) -> DataFrame:
        """Distinct `(tx_hash, n)` outpoints referenced by any input."""
        inputs_with_prevout = self.input_rows.filter(
            "prev_tx IS NOT NULL AND prev_n IS NOT NULL"
        )
        return inputs_with_prevout.select(*PREVOUT_KEY).distinct().toDF(*OUTPOINT_KEY)

    @cached_property
    def links(self) -> DataFrame:
        """Distinct `(prev_tx, tx_hash)` edges where a child spends a parent's existing output."""
        return self.spends.select("prev_tx", "tx_hash").distinct()

    @cached_property
    def senders(self) -> DataFrame:
        """Total spent per transaction and address: `(tx_hash, address, debit_btc)`."""
        spends = self.hot.spenders.cluster(self.spends, TX_KEY)
        return spends.groupBy(*TX_KEY, "address").agg(
            F.sum("value_btc").alias("debit_btc")
        )

    @cached_property
    def receivers(self) -> DataFrame:
        """Total received per transaction and address: `(tx_hash, address, credit_btc)`."""
        return self.outputs.groupBy(*TX_KEY, "address").agg(
            F.sum("value_btc").alias("credit_btc")
        )

    @cached_property
    def entries(self) -> DataFrame:
        """Credits and debits aggregated per `(tx_hash, address)`.

        `receipt_count`, `credit_btc` and `first_n` describe the outputs that pay the address;
        `spend_count` and `debit_btc` describe its outputs that the transaction spends.
        """
        credits = self.coins.select(*TX_KEY, "address", "value_btc", "n")
        debits = self.spends.select(*TX_KEY, "address", "value_btc")
        credits_and_debits = credits.unionByName(debits, allowMissingColumns=True)
        is_credit = F.isnotnull("n")
        return (
            self.hot.transactions.cluster(credits_and_debits, TX_KEY)
            .groupBy(*TX_KEY, "address")
            .agg(
                F.count("n").alias("receipt_count"),
                total("value_btc", where=is_credit).alias("credit_btc"),
                F.min("n").alias("first_n"),
                F.count_if(~is_credit).alias("spend_count"),
                total("value_btc", where=~is_credit).alias("debit_btc"),
            )
        )
