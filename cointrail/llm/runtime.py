"""Helpers for running this package's code on executors and managing intermediate tables."""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cache, partial
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cointrail.session import default_settings
from cointrail.sources import scratch
from cointrail.sources.files import SharedPath

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).parents[1]

_LOW_RESOURCE_CONF = {
    # Every step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A task holds several batches at once, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch.scope` in which each step also cleans up its shuffle files on completion."""
    ship_package(spark)
    with default_settings(spark, _LOW_RESOURCE_CONF), scratch.scope(spark) as persist:
        yield persist


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `step` with `mapInArrow`."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(partial(_run_and_release_memory, step), schema)


def _run_and_release_memory(
    step: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run `step`, then release unused Arrow memory.

    Spark reuses Python workers, whose allocators would otherwise each retain their peak memory.
    """
    yield from step(batches)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows one at a time. Intended for large rows that each hold a whole block of data."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so that a join on `key` doesn't shuffle them.

    Bucketing requires a catalog table. The catalog entry is dropped immediately, but the files
    and the returned scan remain valid.
    """
    spark = rows.sparkSession
    table_name = f"cointrail_{uuid4().hex}"
    path = SharedPath(spark, scratch.new_scoped_path(spark)).qualified()
    rows.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def release_broadcasts(spark: SparkSession) -> None:
    """Release the broadcasts of finished queries, which would otherwise accumulate in long loops.

    Spark removes a broadcast once its handle is garbage collected, but triggers periodic GC only
    every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
    _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Ask the JVM to return freed native memory to the OS, if its version and platform allow."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the implementing class, so call the interface method by reflection.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors. No-op if it was submitted as an archive."""
    if not _PACKAGE.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    archive_path = SharedPath(spark, f"{scratch.new_application_path(spark)}.zip")
    archive_path.publish(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())
