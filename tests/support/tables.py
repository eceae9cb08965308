"""Write small test datasets and normalize query results for comparison."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cointrail.plans.definitions import with_ledger_views

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_LINE_SCHEMA = {
    "line_id": pa.int64(),
    "arrived_at": _TIMESTAMP_TYPE,
    "raw_line": pa.string(),
}
_TABLE_SCHEMAS = {
    "ledger_tx": {
        "tx_hash": pa.string(),
        "block_hash": pa.string(),
        "epoch_s": pa.int64(),
        "in_count": pa.int32(),
        "out_count": pa.int32(),
    },
    "ledger_vout": {
        "tx_hash": pa.string(),
        "value_btc": pa.decimal128(16, 8),
        "n": pa.int32(),
        "address": pa.string(),
    },
    "ledger_vin": {
        "spending_tx": pa.string(),
        "prev_tx": pa.string(),
        "prev_n": pa.int32(),
    },
    "dump_tx": _RAW_LINE_SCHEMA,
    "dump_vout": _RAW_LINE_SCHEMA,
    "dump_vin": _RAW_LINE_SCHEMA,
    "address_tags": {
        "tag_id": pa.int64(),
        "address": pa.string(),
        "category": pa.string(),
        "provider": pa.string(),
    },
    "watchlist": {
        "address": pa.string(),
        "category": pa.string(),
        "case_name": pa.string(),
    },
    "usd_rates": {"quoted_at": _TIMESTAMP_TYPE, "usd_per_btc": pa.decimal128(12, 4)},
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in _TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        arrays = {
            column: pa.array(
                [_coerce_value(row[index], data_type) for row in rows], data_type
            )
            for index, (column, data_type) in enumerate(schema.items())
        }
        pq.write_table(pa.table(arrays), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in _TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def select(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, which may reference the cleaned ledger views."""
    return collect_sorted_rows(run_sql(data_dir, with_ledger_views(query)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted on non-float values so that rounding error cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that rows match, ignoring order. Also compare schemas if `expected` is an Arrow table."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert _get_schema_signature(actual) == _get_schema_signature(expected)
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _coerce_value(value, data_type: pa.DataType):
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(data_type)
        else value
    )


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [(value is not None, value) for value in non_float_values]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "timestamp"
        if hasattr(data_type, "value_type"):
            return f"list of {get_type_name(data_type.value_type)}"
        return str(data_type).removeprefix("large_").removesuffix("_view")

    return [(field.name, get_type_name(field.type)) for field in table.schema]
