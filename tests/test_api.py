"""The operator facade picks the batch form on tables."""

from __future__ import annotations

import tempfile

from helpers import rows
from pyspark.sql import functions as F

from tidemark import api

RUN = ["10000 a", "11000 a", "15000 a", "16000 b", "20000 b", "14000 b", "22999 a", "23000 a", "bad"]


def arrivals(spark):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(RUN)], "seq long, value string")
    return api.parse_events(df)


def test_parse_and_windows(spark):
    events = arrivals(spark)
    assert events.count() == 8
    closed = api.tumbling_sum(events, 10_000, watermark=api.bounded(3_000))
    assert rows(closed.select(F.unix_millis("window_start"), "key", "total")) == [(10000, "a", 3), (10000, "b", 2)]
    everything = api.tumbling_sum(events, 10_000)
    assert rows(everything.select(F.unix_millis("window_start"), "key", "total")) == [
        (10000, "a", 3), (10000, "b", 2), (20000, "a", 2), (20000, "b", 1)
    ]
    sums = api.tumbling_sum(events, 10_000, value=F.col("event_ms"))
    assert rows(sums.select("key", "total"))[0] == ("a", 10000 + 11000 + 15000)


def test_classify_and_keyed(spark):
    classes = api.classify_arrivals(arrivals(spark), 10_000, api.punctuated(["b"]))
    assert {r["status"] for r in classes.collect()} <= {"emitted", "late", "pending"}
    kv = spark.createDataFrame([(1, 1, 3), (2, 1, 5), (3, 2, 4), (4, 1, 7), (5, 1, 4)], "seq long, key long, value long")
    assert rows(api.running_sum(kv), ["seq", "running_total"]) == [(1, 3), (2, 8), (3, 4), (4, 15), (5, 19)]
    assert rows(api.count_window_avg(kv)) == [(1, 0, 4), (1, 1, 5)]
    assert rows(api.keyed_sum(kv)) == [(1, 19, 4), (2, 4, 1)]


def test_buffer_and_results(spark):
    recs = spark.createDataFrame([(1, 0, "1", 1), (2, 0, "2", 2), (3, 0, "3", 3)], "seq long, shard int, key string, value int")
    assert rows(api.buffered_batches(recs, 2), ["seq", "batch_no"]) == [(1, 0), (2, 0)]
    assert rows(api.buffered_batches(recs, 2, include_pending=True), ["seq", "batch_no"]) == [(1, 0), (2, 0), (3, 1)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    api.write_results(recs, path)
    api.write_results(recs, path)
    assert spark.read.parquet(path).count() == 3
    tokens = api.tokenize(spark.createDataFrame([("A  b ",)], "value string"), normalize=False)
    assert [r["word"] for r in tokens.orderBy("pos").collect()] == ["A", "", "b"]


def test_user_column_names_and_timestamps(spark):
    df = spark.createDataFrame(
        [(i + 1, v.split(" ")[1], int(v.split(" ")[0])) for i, v in enumerate(RUN[:-1])],
        "arrival long, user string, ms long",
    ).withColumn("at", F.timestamp_millis("ms"))
    closed = api.tumbling_sum(df, 10_000, api.bounded(3_000), key="user", time="at", order="arrival")
    assert rows(closed.select(F.unix_millis("window_start"), "key", "total")) == [(10000, "a", 3), (10000, "b", 2)]
    classes = api.classify_arrivals(df, 10_000, api.bounded(3_000), key="user", time="ms", order="arrival")
    assert rows(classes.where("status = 'pending'"), ["seq"]) == [(5,), (7,), (8,)]
