"""Text files: write one file per name and read them back as lines."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
from helpers import rows

from tidemark.operators.snapshots import continued_offsets
from tidemark.sources.counter import counter_range
from tidemark.sources.results import read_results, write_results


def test_results_rerun_replaces(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    write_results(df, path, partition_by=["v"])
    write_results(df, path, partition_by=["v"])
    assert rows(read_results(spark, path), ["k"]) == [(1,), (2,)]


def test_counter_continues_like_the_restarted_source(spark):
    resumed = spark.createDataFrame([(7, 0, 2**60 + 1), (7, 1, 0)], "run_id long, shard int, resume_offset long")
    got = continued_offsets(resumed, 50).select("shard", "offset")
    assert rows(got) == rows(counter_range(spark, shards=2, rows=100, resume=resumed))
