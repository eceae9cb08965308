"""Track which directories a job scans, based on its query plans, and which it writes."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@dataclass
class ScanStats:
    """Scan counts per directory and the paths of Parquet writes."""

    scans: Counter[str] = field(default_factory=Counter)
    writes: list[str] = field(default_factory=list)

    def writes_under(self, directory: str) -> int:
        return sum(path.startswith(f"{directory}/") for path in self.writes)

    def add_scans_of(self, df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                self.scans[leaf.relation().location().rootPaths().mkString(",")] += 1


@contextmanager
def recorded_passes() -> Iterator[ScanStats]:
    """Record scan stats for every Parquet write and collect in the block, across all threads."""
    stats = ScanStats()
    original_write = DataFrameWriter.parquet
    original_collect = DataFrame.collect

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        stats.add_scans_of(writer._df)
        stats.writes.append(path)
        original_write(writer, path, **options)

    def record_and_collect(df: DataFrame) -> list:
        stats.add_scans_of(df)
        return original_collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(DataFrame, "collect", record_and_collect)
        yield stats
