"""Measure a job's shuffle size from the shuffle files it writes in a local session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession

from cointrail.session import default_settings

_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false",
}


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action`, with auto-broadcast disabled to mimic large tables."""
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    with default_settings(spark, _SETTINGS):
        action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes
