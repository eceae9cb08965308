"""Run a streaming job over stored tables, to backfill its state before it goes live."""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.sources.files import SharedPath
from cointrail.sources.tables import read_table
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.job import StreamJob


def replay(
    job: StreamJob, data_dir: str, deliveries: int, text: bool = False
) -> DataFrame:
    """Replay the job's source tables through a new inbox in its folder and return its result.

    The job restarts from its checkpoint for each delivery, as it would in scheduled runs.
    """
    if deliveries < 1:
        raise ValueError(f"deliveries must be at least 1, not {deliveries}")
    inbox = Inbox(job.spark, f"{job.folder}/inbox", text)
    SharedPath(job.spark, inbox.folder).require_absent()
    tables = {name: read_table(job.spark, data_dir, name) for name in job.tables}
    for delivery in split_into_deliveries(tables, deliveries):
        for name, df in delivery.items():
            inbox.deliver(name, df)
        job.run(inbox)
    return job.result()


def split_into_deliveries(
    tables: Mapping[str, DataFrame], count: int
) -> list[dict[str, DataFrame]]:
    """Split tables into consecutive `arrived_at` ranges, or randomly if any lacks that column."""
    if not all("arrived_at" in df.columns for df in tables.values()):
        splits = [df.randomSplit([1.0] * count, seed=0) for df in tables.values()]
        return [dict(zip(tables, delivery)) for delivery in zip(*splits)]
    arrival = F.unix_micros("arrived_at")
    arrival_times = reduce(
        DataFrame.union, (df.select("arrived_at") for df in tables.values())
    )
    first, last = (
        bound or 0
        for bound in arrival_times.agg(F.min(arrival), F.max(arrival)).first()
    )
    bounds = [first + (last + 1 - first) * step // count for step in range(count + 1)]
    return [
        {
            name: df.filter(arrival.between(start, end - 1))
            for name, df in tables.items()
        }
        for start, end in pairwise(bounds)
    ]
