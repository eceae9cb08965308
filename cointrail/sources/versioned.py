"""Versioned Parquet tables with atomic commits, safe against job failures and retries.

Each change is written to a new folder under `data/`. It is committed when a small manifest listing
the table's folders is published under `versions/`. Nothing is overwritten, so readers are isolated
from writes and an interrupted change is never visible. Concurrent writers are not supported.

A folder is compacted with the later ones once they hold more than twice its rows. This keeps the
folder count and write amplification low, however small the changes are. Superseded folders are
retained unless the session sets `spark.cointrail.removeSuperseded` to `true`. In that case a job
deletes the ones it wrote itself, which can break a reader that is still on the old version.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cointrail.sources.files import OwnFolder, SharedPath
from cointrail.sources.scratch import estimate_input_rows, materialize_if_large

REMOVE_SUPERSEDED = "spark.cointrail.removeSuperseded"

# Large folders are hash-partitioned by the lookup key, if any, into buckets ("slots") of this size.
ROWS_PER_SLOT = 200_000
_MAX_SLOT_BITS = 16


@dataclass(frozen=True)
class Part:
    """A data folder with `2 ** slot_bits` hash buckets, unpartitioned if `slot_bits` is 0."""

    name: str
    rows: int
    slot_bits: int = 0


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. `batch_id` is the last committed micro-batch."""

    version: int = 0
    parts: list[Part] = field(default_factory=list)
    batch_id: int = -1
    schema: str = ""
    key: list[str] = field(default_factory=list)

    def includes(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.batch_id


class VersionedTable(ABC):
    """Base class for versioned tables. Writes with an already committed `batch_id` are skipped.

    A large write that passes `expected_rows` is bucketed directly; otherwise it is written once to
    get the row count and then rewritten. The estimate can be rough and never affects the data.
    """

    key: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        lookup_key: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._lookup_key = lookup_key
        self._written: dict[str, OwnFolder] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._manifest().version > 0

    def read(self) -> DataFrame:
        return self._current([self._paths(part) for part in self._manifest().parts])

    def read_around(self, keys_df: DataFrame, key_count: int = 0) -> DataFrame:
        """Return a superset of the rows whose lookup key appears in `keys_df`.

        Only matching buckets are read, unless `key_count`, the row count of `keys_df`, is so large
        that pruning would cost about as much as a full scan.
        """
        parts, slots = self._manifest().parts, None
        if any(part.slot_bits for part in parts) and _should_prune(parts, key_count):
            slot_rows = keys_df.select(self._slot(_MAX_SLOT_BITS)).distinct().collect()
            slots = [slot for (slot,) in slot_rows]
        return self._current([self._paths(part, slots) for part in parts], slots)

    def narrowed_to(self, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows matching the materialized `keys_df` on `key`, plus at most about twice
        as many other rows as `keys_df` has. `key` must include any lookup key."""
        key_count = estimate_input_rows(keys_df)
        rows = self.read_around(keys_df, key_count)
        if _should_prune(self._manifest().parts, key_count):
            return rows.join(keys_df, list(key), "left_semi")
        return rows

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, expected_rows: int = 0
    ) -> None:
        """Overwrite the table with `rows`."""
        self._change(self._conform(rows), batch_id, expected_rows, keep_earlier=False)

    def unused_folders(self) -> list[str]:
        """List data folders the current version doesn't reference, for a retention job to delete."""
        referenced = {part.name for part in self._manifest().parts}
        names = SharedPath(self.spark, f"{self.folder}/data").child_names()
        return [self._data_path(name) for name in names if name not in referenced]

    @abstractmethod
    def _combined(self, paths: list[list[str]], from_start: bool) -> DataFrame:
        """Merge consecutive parts into one. `from_start` means they begin with the base part."""

    def _current(
        self, paths: list[list[str]], slots: list[int] | None = None
    ) -> DataFrame:
        rows = self._combined(paths, from_start=True)
        if slots is None:
            return rows
        # Bucket counts vary between parts, so only keys in the requested buckets are complete.
        slot_list = ", ".join(map(str, [-1, *slots]))
        with_slot = rows.withColumn("_slot", self._slot(_MAX_SLOT_BITS))
        return with_slot.filter(f"_slot IN ({slot_list})").drop("_slot")

    def _change(
        self,
        rows: DataFrame,
        batch_id: int | None,
        expected_rows: int,
        keep_earlier: bool = True,
    ) -> None:
        previous = self._manifest()
        if previous.includes(batch_id):
            return
        earlier = previous.parts if keep_earlier else []
        new_parts = self._write(rows, self._new_slot_bits(earlier, expected_rows))
        parts = self._compacted([*earlier, *new_parts])
        batch_id = previous.batch_id if batch_id is None else batch_id
        manifest = Manifest(
            previous.version + 1, parts, batch_id, self.schema.toDDL(), list(self.key)
        )
        path = SharedPath(
            self.spark, f"{self.folder}/versions/{manifest.version:010d}.json"
        )
        path.publish_text(json.dumps(asdict(manifest)))
        # A folder in neither version was never visible to readers, so it is safe to delete.
        remove_superseded = self.spark.conf.get(REMOVE_SUPERSEDED, "false") == "true"
        for name in self._written.keys() - {part.name for part in parts}:
            folder = self._written.pop(name)
            if remove_superseded or all(name != part.name for part in previous.parts):
                folder.remove()

    def _new_slot_bits(self, earlier: list[Part], rows: int) -> int:
        """Return `slot_bits` for a new part, or 0 if it is about to be compacted with `earlier`."""
        part = Part("new", rows, self._slot_bits(rows))
        return part.slot_bits if self._first_to_merge([*earlier, part]) is None else 0

    def _first_to_merge(self, parts: list[Part]) -> int | None:
        """Return the index of the first part that needs compaction or more buckets, if any."""
        for index, part in enumerate(parts):
            needs_compaction = _row_count(parts[index:]) > 3 * part.rows
            if needs_compaction or self._slot_bits(part.rows) > part.slot_bits:
                return index
        return None

    def _compacted(self, parts: list[Part]) -> list[Part]:
        start = self._first_to_merge(parts)
        if start is None:
            return parts
        merged = self._combined(
            list(map(self._paths, parts[start:])), from_start=not start
        )
        return parts[:start] + self._write(
            merged, self._slot_bits(_row_count(parts[start:]))
        )

    def _write(self, rows: DataFrame, slot_bits: int = 0) -> list[Part]:
        """Write a new part and return it in a list, which is empty if no rows were written."""
        name, observation = uuid4().hex, Observation()
        self._written[name] = SharedPath(
            self.spark, self._data_path(name)
        ).make_folder()
        if slot_bits:
            # Rebalance so typical buckets produce one file and skewed ones are split across tasks.
            rows = rows.withColumn("slot", self._slot(slot_bits)).hint(
                "rebalance", "slot"
            )
        writer = rows.observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        )
        writer.parquet(self._data_path(name), partitionBy="slot" if slot_bits else None)
        count = observation.get["rows"]
        return [Part(name, count, slot_bits)] if count else []

    def _slot_bits(self, rows: int) -> int:
        required_bits = (
            (max(rows - 1, 0) // ROWS_PER_SLOT).bit_length() if self._lookup_key else 0
        )
        return min(required_bits, _MAX_SLOT_BITS)

    def _slot(self, bits: int) -> Column:
        return F.pmod(F.xxhash64(*self._lookup_key), F.lit(1 << bits))

    def _paths(self, part: Part, slots: list[int] | None = None) -> list[str]:
        folder = self._data_path(part.name)
        part_slots = {slot % (1 << part.slot_bits) for slot in slots or ()}
        if slots is None or 2 * len(part_slots) > 1 << part.slot_bits:
            return [folder]
        paths = (f"{folder}/slot={slot}" for slot in part_slots)
        return [path for path in paths if SharedPath(self.spark, path).exists()]

    def _scan(self, paths: list[list[str]], schema: StructType) -> DataFrame:
        folders = [folder for part_paths in paths for folder in part_paths]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _manifest(self) -> Manifest:
        return _read_latest_manifest(self.spark, self.folder)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _data_path(self, name: str) -> str:
        return f"{self.folder}/data/{name}"


class PlainTable(VersionedTable):
    """A table that supports appends and full overwrites."""

    def append(
        self, rows: DataFrame, batch_id: int | None = None, expected_rows: int = 0
    ) -> None:
        self._change(self._conform(rows), batch_id, expected_rows)

    def append_absent(
        self, rows: DataFrame, key: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Append the `rows` whose key is not already in the table."""
        self.append(self.absent(rows, key), batch_id)

    def absent(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the `rows` whose key is not in the table, using a null-safe anti join.

        `key` must include any lookup key. The table is first filtered to the keys in `rows`, so a
        small batch never shuffles the full table.
        """
        join_condition = F.expr(
            " AND ".join(f"{name} <=> stored_{name}" for name in key)
        )
        stored_keys = self.read_around(rows).select(
            *(F.col(name).alias(f"stored_{name}") for name in key)
        )
        return rows.join(
            stored_keys.join(rows, join_condition, "left_semi"),
            join_condition,
            "left_anti",
        )

    def _combined(self, paths: list[list[str]], from_start: bool) -> DataFrame:
        return self._scan(paths, self.schema)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per non-null key. Merges write only the changed rows.

    Hash and address keys spread every batch across all of a table's files, so copy-on-write would
    rewrite the whole table. Instead, changes are stored alongside the base part and applied at
    read time. The lookup key must be a subset of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        key: Sequence[str],
        lookup_key: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, lookup_key)
        self.key = list(key)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | Column | None = None,
        batch_id: int | None = None,
        expected_rows: int = 0,
    ) -> None:
        """Apply `upserts` and delete the keys in `deletes`. Keys must be unique across both.

        If one query produces both, `deletes` can be a predicate on the rows of `upserts`.
        """
        manifest = self._manifest()
        is_deleted = (
            deletes.eqNullSafe(True) if isinstance(deletes, Column) else F.lit(False)
        )
        if manifest.parts:
            schema = StructType(list(self.schema)).add("_deleted", "boolean")
            changes = upserts.select(
                *self.schema.names, is_deleted.alias("_deleted")
            ).to(schema)
            if isinstance(deletes, DataFrame):
                tombstones = deletes.select(*self.key, F.lit(True).alias("_deleted"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            changes = changes.withColumn("_version", F.lit(manifest.version))
        else:
            changes = self._conform(upserts.filter(~is_deleted))
        self._change(changes, batch_id, expected_rows)

    def increment(self, deltas: DataFrame, batch_id: int) -> None:
        """Add `deltas`, one row per key, to the existing values. Missing keys start at 0."""
        deltas = materialize_if_large(self._conform(deltas))
        existing = self.narrowed_to(deltas, self.key)

        def add_delta(name: str) -> Column:
            new = F.col(f"new.{name}")
            old = F.col(f"old.{name}")
            return F.coalesce(new + old, new, old).alias(name)

        joined = deltas.alias("new").join(existing.alias("old"), self.key, "left")
        sums = (add_delta(name) for name in self.schema.names if name not in self.key)
        totals = joined.select(*self.key, *sums)
        self.merge(totals, batch_id=batch_id, expected_rows=estimate_input_rows(deltas))

    def _combined(self, paths: list[list[str]], from_start: bool) -> DataFrame:
        if not from_start:
            return self._latest_changes(paths)
        base = self._scan(paths[:1], self.schema)
        if len(paths) <= 1:
            return base
        unchanged = base.join(self._scan(paths[1:], self.schema), self.key, "left_anti")
        changed = self._latest_changes(paths[1:]).filter("NOT _deleted")
        return changed.select(*self.schema.names).unionByName(unchanged)

    def _latest_changes(self, paths: list[list[str]]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_version", "integer")
        )
        changes = self._scan(paths, schema)
        if len(paths) == 1:
            return changes
        latest_change = F.max_by(F.struct(*schema.names), "_version").alias("newest")
        return changes.groupBy(*self.key).agg(latest_change).select("newest.*")


def read_versioned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of the `PlainTable` or `KeyedTable` stored in `folder`."""
    manifest = _read_latest_manifest(spark, folder)
    if not manifest.version:
        raise FileNotFoundError(f"{folder} holds no versioned table")
    if manifest.key:
        return KeyedTable(spark, folder, manifest.schema, manifest.key).read()
    return PlainTable(spark, folder, manifest.schema).read()


def _row_count(parts: list[Part]) -> int:
    return sum(part.rows for part in parts)


def _should_prune(parts: list[Part], key_count: int) -> bool:
    """Return whether pruning pays off: it scans the keys up to twice to save at most one scan of
    `parts`."""
    return _row_count(parts) > 2 * key_count


def _read_latest_manifest(spark: SparkSession, folder: str) -> Manifest:
    fields = json.loads(
        SharedPath(spark, f"{folder}/versions").read_last_child() or "{}"
    )
    return Manifest(
        **fields | {"parts": [Part(**part) for part in fields.get("parts", [])]}
    )
