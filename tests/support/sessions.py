"""SparkSession helpers for the tests."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from cointrail import build_session
from cointrail.scaling import components, skew
from cointrail.sources import scratch, versioned

_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    # Use a large UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # Compilation dominates the runtime of thousands of tiny jobs; these settings reduce that overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_local_session() -> SparkSession:
    warehouse_settings = {
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-")
    }
    spark = SparkSession.getActiveSession() or build_session(
        "local[*]", _SETTINGS | warehouse_settings
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[SparkSession]:
    """Lower all size thresholds so that small tables exercise the code paths for large, skewed data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "SMALL_TABLE_ROWS", 0)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "ROWS_PER_SLICE", 8)
        patch.setattr(skew, "ROWS_PER_TILE_SIDE", 4)
        patch.setattr(skew, "MATCHES_PER_TASK", 100)
        patch.setattr(components, "EDGES_PER_TASK", 20)
        patch.setattr(versioned, "ROWS_PER_SLOT", 50)
        _configure(spark, settings)
        try:
            yield spark
        finally:
            _configure(spark, original_settings)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, for use in another thread."""
    new_session = spark.newSession()
    settings = spark.conf.getAll.items() - new_session.conf.getAll.items()
    _configure(new_session, dict(settings))
    return new_session


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
