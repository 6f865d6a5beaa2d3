"""A live counting source whose tasks advance and resume each on their own.

Spark's checkpoint of the stream holds the next offset of every task.  The source
itself only hands out ranges, one row per task and micro-batch; the executors
turn them into values.  So little passes through the driver, and a micro-batch that
is repeated after a failure covers the same ranges again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tidemark.session import ship_package

RANGE_SCHEMA = "run_id bigint, shard int, first bigint, last bigint"


class _CountingReader(SimpleDataSourceStreamReader):
    """Offsets map each task, ``"<run_id>/<shard>"``, to its next value and the one it stops before."""

    def __init__(self, starts: dict[str, int], values: int, per_batch: int):
        self.starts, self.values, self.per_batch = starts, values, per_batch

    def initialOffset(self) -> dict:
        return {task: [start, start + self.values] for task, start in self.starts.items()}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {task: [min(at + self.per_batch, stop), stop] for task, (at, stop) in start.items()}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        # Spark copies the iterator, which a generator does not allow.
        return iter([(*map(int, t.split("/")), at, end[t][0] - 1) for t, (at, _) in start.items() if end[t][0] > at])


class CountingSource(DataSource):
    """Registered as ``counting_tasks``; options are ``starts`` (JSON), ``values`` and ``per_batch``."""

    @classmethod
    def name(cls) -> str:
        return "counting_tasks"

    def schema(self) -> str:
        return RANGE_SCHEMA

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _CountingReader(
            json.loads(self.options["starts"]), int(self.options["values"]), int(self.options["per_batch"])
        )


def count_from(spark: SparkSession, resumed: DataFrame, values: int, per_batch: int) -> DataFrame:
    """Live ``run_id, shard, offset``: every task counts up from its ``resume_offset``.

    ``resumed`` holds one row per task, as ``operators.snapshots.resume_offsets``
    gives them.  A task emits up to ``per_batch`` values in each micro-batch and ends
    after ``values`` in all.  A query restarted from its checkpoint goes on
    where each task stood, whatever ``resumed`` says by then.
    """
    ship_package(spark)
    spark.dataSource.register(CountingSource)
    # One number per running task, as in the checkpoint itself.
    starts = {f"{r['run_id']}/{r['shard']}": r["resume_offset"] for r in resumed.collect()}
    ranges = (
        spark.readStream.format("counting_tasks")
        .options(starts=json.dumps(starts), values=str(values), per_batch=str(per_batch))
        .load()
    )
    return ranges.select("run_id", "shard", F.explode(F.sequence("first", "last")).alias("offset"))
