"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`.

Writing a result there cuts its lineage, survives the loss of any executor, and tells the planner
its true size, so that Spark broadcasts it only if it really is small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, lru_cache
from math import inf
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cointrail.sources.files import OwnFolder, SharedPath

# Tables with up to this many rows easily fit in one task, so skew handling only adds overhead.
SMALL_TABLE_ROWS = 100_000

# Row counts come from Parquet footers. Tables over these limits are assumed large, not counted.
_MAX_COUNTED_BYTES = 16 * 1024 * 1024
_MAX_COUNTED_FILES = 32
_FAN_OUT_MARKER = "multiplied_rows"

_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cointrail-"))
    return sc.getCheckpointDir()


def new_scoped_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing `scope` or application exits."""
    return _new_unique_path(_get_current_folder(spark))


def new_application_path(spark: SparkSession) -> str:
    """Return a unique path that is retained until the application exits, regardless of `scope`."""
    return _new_unique_path(
        _get_application_folder(spark, get_checkpoint_folder(spark))
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the scratch space used by a `with` block on exit.

    Yields a `keep` function that materializes a result in the parent scope to outlive the block.
    """
    parent_folder = _get_current_folder(spark)
    scope_folder = SharedPath(
        spark, _new_unique_path(parent_folder)
    ).make_temporary_folder()
    token = _scope.set(scope_folder)
    try:
        yield lambda rows: write_and_scan(rows, _new_unique_path(parent_folder))
    finally:
        _scope.reset(token)
        scope_folder.remove()


def write_and_scan(
    rows: DataFrame, folder: str, codec: str | None = "zstd"
) -> DataFrame:
    """Write `rows` to a new Parquet folder and return a scan of it.

    Zstandard is the default because it halves the size of hex hashes, which Snappy can't compress.
    Pass `codec=None` to use the session's codec.
    """
    rows.write.parquet(folder, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch space and return a scan of the result."""
    return write_and_scan(rows, new_scoped_path(rows.sparkSession))


def materialize_with_metric(
    rows: DataFrame, metric: Column, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `rows`, in a new `folder` if given, and compute `metric` in the same pass."""
    observation = Observation()
    observed = rows.observe(observation, metric.alias("metric"))
    materialized = write_and_scan(
        observed, folder or new_scoped_path(rows.sparkSession)
    )
    return materialized, observation.get["metric"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    return materialize_with_metric(rows, F.count("*"))


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless recomputing them is cheaper than writing them."""
    return rows if has_small_inputs(rows) or _is_plain_scan(rows) else materialize(rows)


def has_small_inputs(rows: DataFrame, share: float = 1.0) -> bool:
    """Return whether every source table of `rows` has at most `share * SMALL_TABLE_ROWS` rows.
    Tables that need a Spark job to count, and plans tagged by `mark_fan_out`, count as large.
    """
    plan = rows._jdf.queryExecution().analyzed()
    tables = plan.collectLeaves()
    counts = (
        _count_table_rows(rows.sparkSession, tables.apply(index))
        for index in range(tables.size())
    )
    limit = share * SMALL_TABLE_ROWS
    return (
        all(count <= limit for count in counts)
        and _FAN_OUT_MARKER not in plan.toString()
    )


def estimate_input_rows(rows: DataFrame) -> int:
    """Estimate the total row count of the Parquet sources of `rows` from a sample of footers.

    Does not trigger a Spark job. Non-Parquet sources count as empty.
    """
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_table_rows(rows.sparkSession, tables.apply(index))
        for index in range(tables.size())
    )


def mark_fan_out(rows: DataFrame) -> DataFrame:
    """Tag a DataFrame that may be much larger than its sources, e.g. after a many-to-many join."""
    return rows.alias(_FAN_OUT_MARKER)


def _count_table_rows(spark: SparkSession, table) -> float:
    if table.nodeName() != "LogicalRelation":
        max_rows = table.maxRows()
        return max_rows.get() if max_rows.isDefined() else inf
    relation = table.relation()
    size = relation.sizeInBytes()
    if size > _MAX_COUNTED_BYTES or relation.toString() != "parquet":
        return inf
    files = relation.inputFiles()
    return (
        _count_parquet_rows(spark, tuple(files), size)
        if len(files) <= _MAX_COUNTED_FILES
        else inf
    )


def _estimate_table_rows(spark: SparkSession, table) -> int:
    if (
        table.nodeName() != "LogicalRelation"
        or table.relation().toString() != "parquet"
    ):
        return 0
    files = table.relation().inputFiles()
    size = table.relation().sizeInBytes()
    step = len(files) // _MAX_COUNTED_FILES + 1
    sampled_files = tuple(files[index] for index in range(0, len(files), step))
    return (
        _count_parquet_rows(spark, sampled_files, size)
        * len(files)
        // max(len(sampled_files), 1)
    )


@lru_cache(maxsize=1_024)
def _count_parquet_rows(spark: SparkSession, files: tuple[str, ...], size: int) -> int:
    """Count rows in Parquet `files`. `size` is in the cache key so rewritten files are recounted."""
    return sum(SharedPath(spark, unquote(file)).parquet_row_count() for file in files)


def _is_plain_scan(rows: DataFrame) -> bool:
    """Return whether `rows` is a file scan with only projections applied."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _new_unique_path(parent: OwnFolder) -> str:
    return f"{parent.location}/{uuid4().hex}"


def _get_current_folder(spark: SparkSession) -> OwnFolder:
    return _scope.get() or _get_application_folder(spark, get_checkpoint_folder(spark))


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> OwnFolder:
    return SharedPath(
        spark, f"{parent}/cointrail-{uuid4().hex}"
    ).make_temporary_folder()
