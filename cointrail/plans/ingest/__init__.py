"""Parse dumps into typed tables and merge them into the stored history.

Passing the `output_dir` of an earlier run to a merge updates that run's table incrementally.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cointrail import dump_jobs
from cointrail.ledger_index import open_ledger
from cointrail.operators import merges
from cointrail.sources.dumps import (
    DUMP_FORMATS,
    INPUT_DUMP,
    OUTPUT_DUMP,
    TRANSACTION_DUMP,
    DumpFormat,
)
from cointrail.sources.scratch import new_scoped_path
from cointrail.sources.tables import read_table, table_path


def load_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the transaction dump once into a typed table."""
    return dump_jobs.load(
        spark, TRANSACTION_DUMP, table_path(data_dir, "dump_tx"), output_dir
    )


def load_vout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the output dump once into a typed table with exact amounts."""
    return dump_jobs.load(
        spark, OUTPUT_DUMP, table_path(data_dir, "dump_vout"), output_dir
    )


def load_vin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the input dump once into a typed table."""
    return dump_jobs.load(
        spark, INPUT_DUMP, table_path(data_dir, "dump_vin"), output_dir
    )


def quarantine_dump_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected line with its rejection reason, so data loss can be audited."""
    paths = {dump: table_path(data_dir, name) for name, dump in DUMP_FORMATS.items()}
    rejected_lines, _ = dump_jobs.quarantine(
        spark, paths, output_dir or new_scoped_path(spark)
    )
    return rejected_lines


def dump_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rejected lines per delivery to detect truncated or corrupt files."""
    counts = (
        dump.delivery_counts(read_table(spark, data_dir, name))
        for name, dump in DUMP_FORMATS.items()
    )
    return reduce(DataFrame.union, counts)


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the transaction dump into the history, keeping the latest block and time per hash."""
    table = merges.transaction_table(
        output_dir or new_scoped_path(spark), open_ledger(spark, data_dir)
    )
    table.merge(_parse_dump(spark, data_dir, TRANSACTION_DUMP))
    return table.read()


def upsert_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the output dump by outpoint, applying corrections and late-arriving rows."""
    table = merges.output_table(
        output_dir or new_scoped_path(spark), open_ledger(spark, data_dir)
    )
    table.merge(_parse_dump(spark, data_dir, OUTPUT_DUMP))
    return table.read()


def append_new_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the dump's inputs to the history, skipping those that already exist."""
    table = merges.InputTable(
        output_dir or new_scoped_path(spark), open_ledger(spark, data_dir)
    )
    table.merge(_parse_dump(spark, data_dir, INPUT_DUMP))
    return table.read()


def refresh_unspent_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored UTXO set, inserting new outputs and deleting spent ones."""
    table = merges.UnspentTable(
        output_dir or new_scoped_path(spark), open_ledger(spark, data_dir)
    )
    table.merge(
        _parse_dump(spark, data_dir, OUTPUT_DUMP),
        _parse_dump(spark, data_dir, INPUT_DUMP),
    )
    return table.read()


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored monthly counts from the dump without double-counting redelivered hashes."""
    table = merges.MonthlyCountTable(
        output_dir or new_scoped_path(spark), open_ledger(spark, data_dir)
    )
    table.merge(_parse_dump(spark, data_dir, TRANSACTION_DUMP))
    return table.read()


def _parse_dump(spark: SparkSession, data_dir: str, dump: DumpFormat) -> DataFrame:
    return dump.parse(read_table(spark, data_dir, dump.name))
