"""Live counters, rankings, candles and watermark records on small made-up streams."""

from __future__ import annotations

import json
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from helpers import rows
from pyspark.sql import functions as F
from test_streaming import deliver

from tidemark import api
from tidemark.operators.eventtime import BoundedDelay, Conditional
from tidemark.plans import live
from tidemark.sources.results import read_results
from tidemark.streaming.jobs import run_to_end
from tidemark.streaming.sinks import UpsertLog

HOUR = "2026-03-02T{:02d}:30:00.000000Z"


def folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/in")
    return root


def test_counters_resume_each_from_its_own_offset(spark):
    root = folder()
    starts = {(7, 0): 40, (7, 1): 0, (9, 0): 2**62}
    resumed = spark.createDataFrame([(r, s, o) for (r, s), o in starts.items()], "run_id long, shard int, resume_offset long")

    def run(batches):
        query = live.start_counters(spark, resumed, f"{root}/out", f"{root}/ck", values=100, per_batch=30)
        while batches and len(query.recentProgress) < batches:
            query.awaitTermination(0.05)
        if not batches:
            query.processAllAvailable()
        query.stop()

    run(1)
    assert 0 < read_results(spark, f"{root}/out").count() < 300
    # What the table says later no longer matters: the checkpoint does.
    resumed = resumed.withColumn("resume_offset", F.lit(5).cast("long"))
    run(2)
    run(0)
    run(0)
    expected = [(r, s, o + i) for (r, s), o in starts.items() for i in range(100)]
    assert rows(read_results(spark, f"{root}/out")) == sorted(expected)


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_top_words_do_not_depend_on_micro_batches(spark, files_per_batch):
    root, pick = folder(), random.Random(4)
    lines = [(pick.randrange(3), " ".join(pick.choices("abcdEfGh", k=5))) for _ in range(60)]
    for half in (range(3), range(3, 6)):
        for i in half:
            rows_of_file = [{"seq": 1, "arrived_at": HOUR.format(h), "value": v} for h, v in lines[i::6]]
            deliver(f"{root}/in", f"{i}.json", "".join(json.dumps(r) + "\n" for r in rows_of_file))
        run_to_end(live.start_top_words(spark, f"{root}/in", f"{root}/t", f"{root}/ck", size=4, max_files_per_trigger=files_per_batch))
    counts = defaultdict(Counter)
    for hour, value in lines:
        counts[hour].update(value.lower().split())
    expected = [
        (hour, rank + 1, word, n)
        for hour, words in counts.items()
        for rank, (word, n) in enumerate(sorted(words.items(), key=lambda w: (-w[1], w[0]))[:4])
    ]
    table = live.top_words_by_hour(f"{root}/t", 4).table(spark)
    assert rows(table.select(F.hour("hour_start"), "rank", "word", "count")) == sorted(expected)


def test_an_empty_batch_replaces_what_its_first_attempt_wrote(spark):
    log = UpsertLog(folder(), ["k"])
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    log.write_batch(df, 0)
    log.write_batch(df.where("k = 1").withColumn("v", F.lit("new")), 1)
    assert rows(log.latest(spark)) == [(1, "new"), (2, "b")]
    log.write_batch(df.where("false"), 1)
    assert rows(log.latest(spark)) == [(1, "a"), (2, "b")]
    assert rows(log.latest(spark, only=df.where("k = 2").select("k"))) == [(2, "b")]


def _relay(seq, value):
    return json.dumps({"seq": seq, "file_name": f"f{seq}", "line_no": 1, "arrived_at": HOUR.format(1), "value": value}) + "\n"


GUARDED = ["10000 a", "50000 b!", "12000 a", "23000 c"]


def test_a_condition_decides_what_moves_the_watermark(spark):
    """``!`` marks a made-up producer whose clock runs ahead."""
    df = spark.createDataFrame(
        [(i, int(v.split()[0]), v.split()[1][0], v.endswith("!")) for i, v in enumerate(GUARDED)],
        "seq long, event_ms long, key string, ahead boolean",
    )
    for rule in (api.bounded(3_000, when=~F.col("ahead")), api.punctuated(~F.col("ahead"))):
        assert rows(api.tumbling_sum(df, 10_000, rule).select(F.unix_millis("window_start"), "key", "total")) == [(10000, "a", 2)]
    assert rows(api.tumbling_sum(df, 10_000, api.bounded(3_000)), ["key", "total"]) == [("a", 1)]
    classes = api.classify_arrivals(df, 10_000, api.punctuated(F.col("ahead")))
    assert rows(classes, ["seq", "status"]) == [(0, "emitted"), (1, "pending"), (2, "late"), (3, "late")]


@pytest.mark.parametrize("delay", [None, 3_000])
def test_a_condition_works_live(spark, delay):
    root = folder()
    rule = Conditional(F.col("key") != "b", delay)
    for seq, value in enumerate(v.rstrip("!") for v in GUARDED):
        deliver(f"{root}/in", f"{seq}.json", _relay(seq, value))
        run_to_end(live.start_live_windows(spark, f"{root}/in", f"{root}/out", f"{root}/ck", rule, 10_000))
    closed = read_results(spark, f"{root}/out").select(F.unix_millis("window_start"), "key", "count")
    assert rows(closed) == [(10000, "a", 2)]


def test_one_batch_of_many_files_moves_the_watermark_after_each(spark):
    root = folder()
    # Made-up arrivals: 4 is late after file 1, though a copy of 2 comes in between; file 3 has no valid line.
    files = [[(1, "10000 a"), (2, "23000 a")], [(2, "23000 a"), (4, "11000 b")], [(5, "bad")], [(6, "33000 c")]]
    for number, lines in enumerate(files):
        deliver(f"{root}/in", f"{number}.json", "".join(_relay(*line) for line in lines))
    query = live.start_live_windows(
        spark, f"{root}/in", f"{root}/out", f"{root}/ck", BoundedDelay(3_000), 10_000, state_partitions=1, trace_dir=f"{root}/trace"
    )
    assert len(run_to_end(query)) == 1
    closed = read_results(spark, f"{root}/out").select(F.unix_millis("window_start"), "key", "count")
    assert rows(closed) == [(10000, "a", 1), (20000, "a", 1)]
    trace = live.watermark_trace(spark, f"{root}/in", f"{root}/ck", f"{root}/trace", 10_000)
    assert rows(trace, ["first_seq", "watermark_ms"]) == [(1, 19999), (2, 19999), (5, 19999), (6, 29999)]
