"""Test that merges produce the same result regardless of batching, replays or interruptions."""

import pytest

from cointrail import Ledger
from cointrail.operators import merges
from cointrail.plans.catalog import QUERIES
from cointrail.plans.definitions import load_sql_definitions
from cointrail.sources.dumps import DUMP_FORMATS
from cointrail.sources.tables import read_table
from cointrail.streaming.replay import split_into_deliveries
from tests.support.interruptions import stopped_at_commit
from tests.support.tables import assert_same_rows, run_sql

TABLES = {
    "upsert_transactions": (merges.transaction_table, ["dump_tx"]),
    "upsert_outputs": (merges.output_table, ["dump_vout"]),
    "append_new_inputs": (merges.InputTable, ["dump_vin"]),
    "refresh_unspent_outputs": (merges.UnspentTable, ["dump_vout", "dump_vin"]),
    "refresh_monthly_counts": (merges.MonthlyCountTable, ["dump_tx"]),
}


@pytest.mark.parametrize("name", TABLES)
def test_incremental_merge_is_idempotent_on_redelivery(
    spark, messy_dir, tmp_path, name
):
    open_table, dump_names = TABLES[name]
    dumps = {
        dump_name: read_table(spark, messy_dir, dump_name) for dump_name in dump_names
    }
    first, second = split_into_deliveries(dumps, 2)
    for delivery in (first, second, first):
        table = open_table(str(tmp_path), Ledger.read(spark, messy_dir))
        table.merge(
            *(
                DUMP_FORMATS[dump_name].parse(lines_df)
                for dump_name, lines_df in delivery.items()
            )
        )
    assert_same_rows(table.read(), run_sql(messy_dir, load_sql_definitions()[name]))


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("upsert_outputs", 2),
        ("refresh_unspent_outputs", 4),
        ("refresh_monthly_counts", 4),
    ],
)
def test_rerun_recovers_from_interrupted_merge(
    spark, messy_dir, tmp_path, name, commit
):
    with stopped_at_commit(commit):
        QUERIES[name](spark, messy_dir, str(tmp_path))
    result_df = QUERIES[name](spark, messy_dir, str(tmp_path))
    assert_same_rows(result_df, run_sql(messy_dir, load_sql_definitions()[name]))
