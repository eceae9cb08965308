"""Schemas, readers and writers for the Parquet tables in a ledger data folder."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cointrail.sources import scratch
from cointrail.sources.files import SharedPath

TRANSACTIONS_SCHEMA = (
    "tx_hash string, block_hash string, epoch_s bigint, in_count int, out_count int"
)
OUTPUTS_SCHEMA = "tx_hash string, value_btc decimal(16,8), n int, address string"
INPUTS_SCHEMA = "spending_tx string, prev_tx string, prev_n int"
LINES_SCHEMA = "line_id bigint, arrived_at timestamp, raw_line string"

SCHEMAS = {
    "ledger_tx": TRANSACTIONS_SCHEMA,
    "ledger_vout": OUTPUTS_SCHEMA,
    "ledger_vin": INPUTS_SCHEMA,
    "dump_tx": LINES_SCHEMA,
    "dump_vout": LINES_SCHEMA,
    "dump_vin": LINES_SCHEMA,
    "address_tags": "tag_id bigint, address string, category string, provider string",
    "watchlist": "address string, category string, case_name string",
    "usd_rates": "quoted_at timestamp, usd_per_btc decimal(12,4)",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a new Parquet table to `folder` (scratch space by default) and read it back."""
    return scratch.write_and_scan(
        rows, folder or scratch.new_scoped_path(rows.sparkSession), codec=None
    )


def write_partitions(
    rows: DataFrame, folder: str, partition_col: str, only: str | None = None
) -> DataFrame:
    """Write a plain Parquet table partitioned by `partition_col` and read it back.

    If the table exists, overwrite the partition `only`, or all partitions by default, even when
    there are no rows to write. This is a non-destructive dynamic partition overwrite: replaced
    partitions are archived under `_replaced`, which Parquet readers ignore.
    """
    spark, run_id = rows.sparkSession, uuid4().hex
    filtered = rows if only is None else rows.filter(F.col(partition_col) == only)
    # Rebalance so small partitions produce one file and large ones are split across tasks.
    writer = filtered.hint("rebalance", partition_col).write.partitionBy(partition_col)
    if not SharedPath(spark, folder).exists():
        writer.parquet(folder)
    else:
        staging = SharedPath(spark, f"{folder}/_draft_{run_id}").make_temporary_folder()
        writer.mode("append").parquet(staging.location)
        for name in SharedPath(spark, folder).child_names():
            if name.startswith(f"{partition_col}=") and only in (
                None,
                name.partition("=")[2],
            ):
                SharedPath(spark, f"{folder}/{name}").move_to(
                    f"{folder}/_replaced/{run_id}/{name}"
                )
        for name in SharedPath(spark, staging.location).child_names():
            SharedPath(spark, f"{staging.location}/{name}").move_to(f"{folder}/{name}")
        staging.remove()
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)
