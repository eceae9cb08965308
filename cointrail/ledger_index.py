"""An optional index that materializes a ledger's most expensive views for later queries.

Nearly every analysis deduplicates rows, derives transaction timestamps and resolves inputs to
outputs, which shuffles the whole ledger. The index stores those views bucketed by transaction, so
joins and aggregations by transaction need no shuffle. It also stores the skew statistics.
"""

import json
import logging
import time
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cointrail.ledger import TX_KEY, Ledger, LedgerSkew
from cointrail.scaling.skew import HotKeys
from cointrail.sources.files import SharedPath
from cointrail.sources.tables import read_table, table_path

_log = logging.getLogger(__name__)

_FORMAT_VERSION = 2
_SOURCE_TABLES = ("ledger_tx", "ledger_vout", "ledger_vin")
_VIEWS = ("transactions", "outputs", "inputs", "spends")
_JOIN_KEYS = ("creators", "addresses", "spenders", "parents", "prevouts")


@dataclass(frozen=True)
class _BuildMetadata:
    """Metadata for a completed build. `bucket_count` is None if skew prevented bucketing.

    `hot_keys` maps each join key to its number of hot values and their maximum row count.
    """

    name: str
    source_stamp: int
    bucket_count: int | None
    schemas: dict[str, str]
    hot_keys: dict[str, tuple[int, int]]


class _IndexedLedger(Ledger):
    """A ledger whose expensive views are materialized. Other views derive from them as usual."""

    def __init__(self, spark: SparkSession, data_dir: str, build: _BuildMetadata):
        reader = partial(read_table, spark, data_dir)
        skew_stats = {
            key: _read_hot_keys(spark, data_dir, build, key) for key in build.hot_keys
        }
        super().__init__(reader, LedgerSkew(reader, skew_stats))
        read_view = partial(_read_view, spark, data_dir, build)
        self.transactions = read_view("transactions")
        self.times = self.transactions.select(*TX_KEY, "epoch_s").dropna()
        self.outputs = self.coins = read_view("outputs")
        self.inputs = read_view("inputs")
        self.spends = read_view("spends")


def open_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Open the ledger in a data directory, using its index if the index is up to date."""
    if build := _read_latest_build(spark, data_dir):
        if build.source_stamp == _compute_source_fingerprint(spark, data_dir):
            return _IndexedLedger(spark, data_dir, build)
        _log.warning("ignoring the index of %s, since the ledger has changed", data_dir)
    return Ledger.read(spark, data_dir)


def build_index(spark: SparkSession, data_dir: str) -> None:
    """Index a data directory under `ledger_index/`, with one bucket per shuffle partition.

    Queries benefit most when they run with the same number of shuffle partitions. Any previous
    index is retained, and remains in use until this build completes.
    """
    reader = partial(read_table, spark, data_dir)
    ledger = Ledger(reader, LedgerSkew(reader, measure=HotKeys.sample))
    partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skew_stats = {key: getattr(ledger.hot, key) for key in _JOIN_KEYS}
    build = _BuildMetadata(
        name=f"{time.time_ns()}_{uuid4().hex[:8]}",
        source_stamp=_compute_source_fingerprint(spark, data_dir),
        bucket_count=None if ledger.hot.transactions else partition_count,
        schemas={view: getattr(ledger, view).schema.toDDL() for view in _VIEWS},
        hot_keys={
            key: (stats.key_count, stats.greatest) for key, stats in skew_stats.items()
        },
    )
    for key, stats in skew_stats.items():
        if stats.key_count:
            stats.counts.write.parquet(_view_path(data_dir, build, f"busy_{key}"))
    for view in _VIEWS:
        df = getattr(ledger, view)
        path = _view_path(data_dir, build, view)
        if build.bucket_count:
            writer = df.repartition(build.bucket_count, *TX_KEY).write.format("parquet")
            writer = writer.bucketBy(build.bucket_count, *TX_KEY).sortBy(*TX_KEY)
            writer.saveAsTable(_table_name(build, view), path=path)
        else:
            df.write.parquet(path)
    metadata_path = SharedPath(
        spark, f"{data_dir}/ledger_index/builds/{build.name}.json"
    )
    metadata_path.publish_text(json.dumps(asdict(build)))


def _read_latest_build(spark: SparkSession, data_dir: str) -> _BuildMetadata | None:
    metadata_json = SharedPath(
        spark, f"{data_dir}/ledger_index/builds"
    ).read_last_child()
    return _BuildMetadata(**json.loads(metadata_json)) if metadata_json else None


def _compute_source_fingerprint(spark: SparkSession, data_dir: str) -> int:
    """Hash the index format version and each source file's path, size and modification time."""
    paths = [table_path(data_dir, name) for name in _SOURCE_TABLES]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    fingerprint_expr = (
        f"bit_xor(xxhash64({_FORMAT_VERSION}, path, length, modificationTime))"
    )
    return files.selectExpr(fingerprint_expr).first()[0]


def _read_hot_keys(
    spark: SparkSession, data_dir: str, build: _BuildMetadata, key: str
) -> HotKeys:
    key_count, max_row_count = build.hot_keys[key]
    path = _view_path(data_dir, build, f"busy_{key}")
    return HotKeys(
        spark.read.parquet(path) if key_count else None, key_count, max_row_count
    )


def _read_view(
    spark: SparkSession, data_dir: str, build: _BuildMetadata, view: str
) -> DataFrame:
    path = _view_path(data_dir, build, view)
    if not build.bucket_count:
        return spark.read.schema(build.schemas[view]).parquet(path)
    # Spark keeps bucketing metadata only in its catalog, which may not persist across sessions.
    location = SharedPath(spark, path).qualified().replace("'", r"\'")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {_table_name(build, view)} ({build.schemas[view]}) USING parquet
        CLUSTERED BY (tx_hash) SORTED BY (tx_hash) INTO {build.bucket_count} BUCKETS
        LOCATION '{location}'
    """)
    return spark.table(_table_name(build, view))


def _view_path(data_dir: str, build: _BuildMetadata, view: str) -> str:
    return f"{data_dir}/ledger_index/{build.name}/{view}"


def _table_name(build: _BuildMetadata, view: str) -> str:
    return f"cointrail_{view}_{build.name}"
