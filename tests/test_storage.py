"""Tests for scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cointrail.plans.coins import output_lifetimes
from cointrail.session import default_settings
from cointrail.sources import scratch, versioned
from cointrail.sources.files import SharedPath
from cointrail.sources.versioned import KeyedTable, PlainTable, read_versioned
from tests.support.tables import collect_sorted_rows, write_tables

SCHEMA = "name string, amount int"


def values(spark, values_sql: str):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(name, amount)")


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(file).path) for file in df.inputFiles()}


def make_stub_session(master: str, settings: dict[str, str]):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.get_checkpoint_folder(session) == "hdfs:///shared"


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_stub_session("yarn", {}))


def test_scope_deletes_temp_files_and_preserves_retained_results(spark):
    with scratch.scope(spark) as retain:
        temp_df = scratch.materialize(spark.range(3))
        temp_files = get_input_files(temp_df)
        retained_df = retain(temp_df)
    assert not any(file.exists() for file in temp_files)
    assert collect_sorted_rows(retained_df) == [(0,), (1,), (2,)]


def test_inputs_of_large_or_unknown_size_are_treated_as_large(spark):
    small_df = scratch.materialize(spark.range(3))
    assert scratch.has_small_inputs(small_df)
    assert not scratch.has_small_inputs(small_df.union(spark.range(10**9)))
    assert not scratch.has_small_inputs(small_df.rdd.toDF(small_df.schema))


def test_published_files_are_never_overwritten(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "note"))
    path.publish_text("first")
    with pytest.raises(FileExistsError):
        path.publish_text("second")
    assert path.read_text() == "first"


def test_read_last_child_handles_glob_characters_in_path(spark, tmp_path):
    folder = tmp_path / "case {1}, [a]"
    assert SharedPath(spark, str(folder)).read_last_child() is None
    for name in ("02", "10", "01", "_draft"):
        SharedPath(spark, f"{folder}/{name}").publish_text(name)
    assert SharedPath(spark, str(folder)).read_last_child() == "10"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = PlainTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 0, 1):
        table.append(values(spark, f"('a', {batch_id})"), batch_id)
    assert collect_sorted_rows(read_versioned(spark, str(tmp_path))) == [
        ("a", 0),
        ("a", 1),
    ]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = PlainTable(spark, str(tmp_path), SCHEMA)
    table.append(values(spark, "('a', 1)"))
    failing_df = spark.range(1).select(F.raise_error("lost").cast("string"), F.lit(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("name", "amount"))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_merges_apply_in_order_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.merge(values(spark, "('a', 1), ('b', 1), ('c', 1)"))
    first_version_df = table.read()
    table.merge(values(spark, "('a', 2), ('d', 2)"), deletes=values(spark, "('b', 0)"))
    table.merge(values(spark, "('b', 3)"), deletes=values(spark, "('d', 0), ('x', 0)"))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert collect_sorted_rows(
        read_versioned(spark, str(tmp_path))
    ) == collect_sorted_rows(table.read())
    assert table.unused_folders() == []

    table.increment(values(spark, "('c', 4), ('e', 4)"), batch_id=0)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3), ("c", 5), ("e", 4)]
    assert len(table.unused_folders()) == 3
    assert collect_sorted_rows(first_version_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_small_merges_preserve_base_files_and_can_remove_superseded_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_SLOT", 50)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], lookup_key=["name"])
    table.replace(spark.range(400).selectExpr("string(id) AS name", "1 AS amount"))
    base_files = get_input_files(table.read())
    with default_settings(spark, {versioned.REMOVE_SUPERSEDED: "true"}):
        table.merge(
            values(spark, "('a', 1)").limit(0), deletes=values(spark, "('7', 0)")
        )
        for batch_id in range(4):
            table.increment(values(spark, "('8', 1)"), batch_id)
        table.merge(values(spark, "('a', 1)").limit(0))
    assert base_files < get_input_files(table.read())
    assert (
        len(list((tmp_path / "data").iterdir())) == 3 and table.unused_folders() == []
    )
    pruned_df = table.read_around(values(spark, "('7', 0), ('8', 0)"))
    assert len(get_input_files(pruned_df) & base_files) <= len(base_files) / 4
    assert collect_sorted_rows(pruned_df.filter("name IN ('7', '8')")) == [("8", 5)]
    assert read_versioned(spark, str(tmp_path)).count() == 399


def test_merge_applies_delete_condition_to_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.merge(values(spark, "('a', 1), ('b', 1), ('c', 0)"), F.col("amount") == 0)
    table.merge(values(spark, "('a', 0), ('d', NULL)"), F.col("amount") == 0)
    assert collect_sorted_rows(table.read()) == [("b", 1), ("d", None)]


def test_increment_ignores_null_amounts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.increment(
        values(spark, "('a', 1), ('b', NULL), ('c', NULL), ('d', 4)"), batch_id=0
    )
    table.increment(
        values(spark, "('a', NULL), ('b', 2), ('c', NULL), (NULL, 5)"), batch_id=1
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 5),
        ("a", 1),
        ("b", 2),
        ("c", None),
        ("d", 4),
    ]


@pytest.mark.parametrize("expected_rows", [1, 200, 1_000])
def test_table_is_bucketed_regardless_of_row_count_hint(
    large_spark, tmp_path, expected_rows
):
    table = PlainTable(large_spark, str(tmp_path), SCHEMA, ["name"])
    df = large_spark.range(200).selectExpr("string(id) AS name", "1 AS amount")
    table.replace(df, expected_rows=expected_rows)
    lookup_keys_df = scratch.materialize(values(large_spark, "('7', 0)"))
    assert table.read().count() == 200
    assert scratch.estimate_input_rows(table.read()) == pytest.approx(200, rel=0.5)
    assert scratch.estimate_input_rows(table.read_around(lookup_keys_df)) < 100
    assert collect_sorted_rows(table.narrowed_to(lookup_keys_df, ["name"])) == [
        ("7", 1)
    ]


def test_rebuilding_a_month_overwrites_only_its_partition(spark, tmp_path):
    transactions = [("jan", "b1", 1231006505, 1, 1), ("feb", "b2", 1233446400, 1, 1)]

    def write_ledger(dir_name: str, address: str) -> str:
        outputs = [(tx_hash, 1, 0, address) for tx_hash in ("jan", "feb", "untimed")]
        return write_tables(
            tmp_path / dir_name, ledger_tx=transactions, ledger_vout=outputs
        )

    table_dir = str(tmp_path / "lifetimes")
    original_files = get_input_files(
        output_lifetimes(spark, write_ledger("old", "{A}"), table_dir)
    )
    rebuilt_df = output_lifetimes(
        spark, write_ledger("new", "{B}"), table_dir, month="2009-02"
    )

    monthly_rows = collect_sorted_rows(
        spark.read.parquet(table_dir).select("month_label", "address")
    )
    assert monthly_rows == [("2009-01", "{A}"), ("2009-02", "{B}"), ("unknown", "{A}")]
    assert {
        file.parent.name for file in original_files ^ get_input_files(rebuilt_df)
    } == {"month_label=2009-02"}

    output_lifetimes(
        spark, write_tables(tmp_path / "empty"), table_dir, month="2009-01"
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(table_dir).select("month_label", "address")
        )
        == monthly_rows[1:]
    )
