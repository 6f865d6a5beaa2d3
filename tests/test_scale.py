"""Operators under settings of a large cluster, and after interrupted work."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.operators.scan import Running, running_aggregate
from tidemark.session import scratch_dir
from tidemark.streaming.sinks import UpsertLog


def test_hot_key_with_thousands_of_ranges(spark):
    rows = spark.range(3_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"))
    got = running_aggregate(rows, ["k"], [F.col("id")], "id", [Running("n", "count", F.lit(1))], ranges=2_000)
    assert got.where("k = 0").agg(F.max("n"), F.countDistinct("n")).first() == (1_000, 1_000)


def test_interrupted_snapshot_is_ignored(spark):
    path = scratch_dir(spark, "test-upserts")
    log = UpsertLog(path, ["k"])
    log.write_batch(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), 0)
    log.write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    # What a compaction leaves that stopped before its files were committed.
    os.makedirs(f"{path.removeprefix('file:')}/snapshots/_through=1/_temporary")
    assert {tuple(r) for r in log.latest(spark).collect()} == {(1, 11), (2, 20)}
    assert log.compact(spark) == 1
    assert {tuple(r) for r in log.latest(spark).collect()} == {(1, 11), (2, 20)}
