"""Test that the ledger index optimizes query plans without changing results."""

import shutil

import pytest

from cointrail import build_index, open_ledger
from cointrail.operators import flows
from cointrail.plans.catalog import QUERIES
from cointrail.plans.definitions import load_sql_definitions
from tests.support.plans import get_query_plan
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def indexed_dir(spark, messy_dir, tmp_path_factory) -> str:
    data_dir = str(
        shutil.copytree(messy_dir, tmp_path_factory.mktemp("indexed") / "data")
    )
    build_index(spark, data_dir)
    # Simulate a new Spark application, which starts with an empty catalog.
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "address_flow_edges",
        "monthly_category_flows",
        "monthly_value_moved",
        "reconcile_declared_counts",
        "watchlist_top_donors",
    ],
)
def test_indexed_queries_match_sql(spark, indexed_dir, name):
    expected = run_sql(indexed_dir, load_sql_definitions()[name])
    assert_same_rows(QUERIES[name](spark, indexed_dir), expected)


def test_indexed_flow_edges_require_single_shuffle(spark, indexed_dir):
    plan = get_query_plan(flows.build_flow_edges(open_ledger(spark, indexed_dir)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_skips_bucketed_outputs_when_transactions_are_skewed(
    large_spark, messy_dir, tmp_path
):
    data_dir = str(shutil.copytree(messy_dir, tmp_path / "data"))
    build_index(large_spark, data_dir)
    ledger = open_ledger(large_spark, data_dir)
    assert ledger.hot.creators
    assert "spark_catalog" not in get_query_plan(ledger.outputs)
    expected = run_sql(data_dir, load_sql_definitions()["address_flow_edges"])
    assert_same_rows(flows.build_flow_edges(ledger), expected)


def test_stale_index_is_ignored(spark, tmp_path):
    build_index(spark, write_tables(tmp_path, ledger_vout=[("t", 1, 0, "{A}")]))
    data_dir = write_tables(tmp_path, ledger_vout=[("t", 1, 0, "{B}")])
    assert collect_sorted_rows(open_ledger(spark, data_dir).outputs) == [
        ("t", 0, 1, "{B}")
    ]
