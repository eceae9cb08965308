"""Per-case ledger subsets that reproduce each case's one-hop traces from the full ledger."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cointrail.ledger import (
    ADDRESS_KEY,
    OUTPOINT_KEY,
    PREVOUT_KEY,
    TX_KEY,
    Ledger,
    as_prevouts,
)
from cointrail.scaling.skew import lookup_join
from cointrail.sources.files import SharedPath
from cointrail.sources.scratch import materialize, scope
from cointrail.sources.tables import SCHEMAS, write_partitions

_FLAGS = ("pays_target", "spends_target", "is_parent")
_CASE_TX_KEYS = ["case_name", *TX_KEY]


def find_case_transactions(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Return `(case_name, tx_hash)` for each case's transactions, flagged by reason for inclusion.

    `pays_target` and `spends_target` mark transactions that pay or spend from a case address.
    `is_parent` marks the parents of paying transactions, even those missing from the ledger.
    Watchlist rows with a null case name are assigned to `unnamed`.
    """
    targets = (
        watchlist.select("address", "case_name")
        .fillna({"case_name": "unnamed"})
        .distinct()
    )
    target_outputs = lookup_join(ledger.output_rows, targets, ADDRESS_KEY)
    receipts = materialize(target_outputs.select("case_name", *OUTPOINT_KEY).distinct())
    paying_txs = receipts.select(*_CASE_TX_KEYS).distinct()
    spending_txs = lookup_join(
        ledger.input_rows, as_prevouts(receipts), PREVOUT_KEY
    ).select(*_CASE_TX_KEYS)
    funding_inputs = lookup_join(
        ledger.input_rows.filter("prev_tx IS NOT NULL"), paying_txs, TX_KEY
    )
    tx_dfs = (paying_txs, spending_txs, funding_inputs.select("case_name", "prev_tx"))
    flagged_dfs = (
        df.withColumn("why", F.lit(flag)) for df, flag in zip(tx_dfs, _FLAGS)
    )
    return (
        reduce(DataFrame.union, flagged_dfs)
        .groupBy(*_CASE_TX_KEYS)
        .agg(*(F.bool_or(F.col("why") == flag).alias(flag) for flag in _FLAGS))
    )


def export_cases(ledger: Ledger, watchlist: DataFrame, output_dir: str) -> DataFrame:
    """Export all raw ledger rows for the transactions from `find_case_transactions`.

    Write three tables, partitioned by case, under `output_dir`, which must not already exist.
    Return the transactions with their row counts per table. Use `read_case` to load an exported
    case as a ledger.
    """
    spark = watchlist.sparkSession
    SharedPath(spark, output_dir).require_absent()
    tables = {
        "ledger_tx": ("tx_rows", "tx_hash", ledger.transaction_rows),
        "ledger_vout": ("output_rows", "tx_hash", ledger.output_rows),
        "ledger_vin": ("input_rows", "spending_tx", ledger.input_rows),
    }
    with scope(spark) as retain_result:
        partition_value = _folder_name(F.col("case_name"))
        case_txs = materialize(
            find_case_transactions(ledger, watchlist).withColumn(
                "case", partition_value
            )
        )
        summary = case_txs
        for table, (count_col, hash_col, df) in tables.items():
            df = lookup_join(
                df, case_txs.select("case", *TX_KEY), TX_KEY
            ).withColumnRenamed(*TX_KEY, hash_col)
            df = df.select(*StructType.fromDDL(SCHEMAS[table]).names, "case")
            written_df = write_partitions(df, f"{output_dir}/{table}", "case")
            row_counts = (
                written_df.groupBy("case", hash_col)
                .count()
                .toDF("case", *TX_KEY, count_col)
            )
            summary = summary.join(row_counts, ["case", *TX_KEY], "left").fillna(
                {count_col: 0}
            )
        return retain_result(
            summary.select(
                *_CASE_TX_KEYS, *_FLAGS, *(name for name, *_ in tables.values())
            )
        )


def read_case(spark: SparkSession, output_dir: str, case_name: str) -> Ledger:
    """Load a case written by `export_cases` as a ledger, reading only that case's partitions."""
    partition_value = spark.range(1).select(_folder_name(F.lit(case_name))).first()[0]

    def read_partition(table: str) -> DataFrame:
        partition_dir = f"{output_dir}/{table}/case={partition_value}"
        paths = [partition_dir] if SharedPath(spark, partition_dir).exists() else []
        return spark.read.schema(SCHEMAS[table]).parquet(*paths)

    return Ledger(read_partition)


def _folder_name(case_name: Column) -> Column:
    """Build a readable, filesystem-safe directory name with a hash suffix to avoid collisions."""
    slug = F.substring(F.regexp_replace(case_name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat_ws("-", slug, F.substring(F.sha2(case_name, 256), 1, 16))
