"""Live jobs on small made-up streams: per-file watermarks, late rows, restarts."""

from __future__ import annotations

import json
import os
import random
import shutil
import tempfile
import time

import pytest
from helpers import rows
from pyspark.sql import functions as F

from tidemark.operators.eventtime import BoundedDelay, Markers
from tidemark.plans import live
from tidemark.sources.counter import counter_range, counter_stream
from tidemark.sources.results import read_results
from tidemark.streaming.jobs import run_to_end, session_settings, start_files
from tidemark.streaming.sinks import UpsertLog

_clock = [time.time() - 10_000]


def deliver(folder, name, text):
    """Write one file into a watched folder with a later modification time than the last."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    _clock[0] += 1
    os.utime(path, (_clock[0], _clock[0]))


def relay(seq, value):
    return json.dumps({"seq": seq, "file_name": f"f{seq}", "line_no": 1, "arrived_at": None, "value": value}) + "\n"


def run_windows(spark, lines, rule, restart_after=None):
    """One file per line; returns (closed windows as rows, late rows dropped)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, staged, out = f"{root}/in", f"{root}/staged", f"{root}/out"
    os.makedirs(inbox)
    cut = restart_after or len(lines)
    for part in (lines[:cut], lines[cut:]):
        for value in part:
            seq = lines.index(value) + 1
            deliver(inbox, f"f{seq:04d}.json", relay(seq, value))
        run_to_end(live.start_event_ingest(spark, inbox, staged, f"{root}/ck1"))
        run_to_end(live.start_live_windows(spark, inbox, out, f"{root}/ck2", rule, 10_000))
    got = read_results(spark, out).select(
        F.unix_millis("window_start").alias("start"), "key", "count"
    )
    if isinstance(rule, Markers):
        return rows(got), None
    return rows(got), live.late_drop_count(spark, staged, out, rule, 10_000).first()["late_rows"]


BOUNDED_RUN = ["10000 a", "11000 a", "15000 a", "16000 b", "20000 b", "14000 b", "22999 a", "23000 a"]
MARKER_RUN = ["10000 a", "19999 b", "20000 a", "25000 b", "30000 b", "31000 b", "39999 c", "40000 a"]


@pytest.mark.parametrize("restart_after", [None, 5])
def test_live_bounded_run(spark, restart_after):
    got, late = run_windows(spark, BOUNDED_RUN, BoundedDelay(3000), restart_after)
    assert got == [(10000, "a", 3), (10000, "b", 2)]
    assert late == 0


def test_live_marker_run(spark):
    got, _ = run_windows(spark, MARKER_RUN, Markers(["a", "b"]), restart_after=4)
    assert got == [
        (10000, "a", 1), (10000, "b", 1),
        (20000, "a", 1), (20000, "b", 1),
        (30000, "b", 2), (30000, "c", 1),
    ]


def test_live_late_rows_are_judged_per_file(spark):
    lines = ["10000 a", "19000 a", "11000 a", "23000 a", "12000 x", "13000 y"]
    got, late = run_windows(spark, lines, BoundedDelay(3000))
    assert got == [(10000, "a", 3)]
    assert late == 2


def test_late_rows_of_one_window_and_key_in_one_file_each_count(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, staged, out = f"{root}/in", f"{root}/staged", f"{root}/out"
    os.makedirs(inbox)
    deliver(inbox, "a.json", relay(1, "10000 a") + relay(2, "23000 a"))
    deliver(inbox, "b.json", relay(3, "11000 x") + relay(4, "12000 x") + relay(5, "13000 x") + relay(5, "13000 x"))
    rule = BoundedDelay(3000)
    run_to_end(live.start_event_ingest(spark, inbox, staged, f"{root}/ck1"))
    run_to_end(live.start_live_windows(spark, inbox, out, f"{root}/ck2", rule, 10_000))
    assert live.late_drop_count(spark, staged, out, rule, 10_000).first()["late_rows"] == 3


@pytest.mark.parametrize("rule", [BoundedDelay(3000), Markers(["a"])])
def test_live_windows_survive_times_beyond_timestamps(spark, rule):
    lines = ["10000 a", "-9223372036854775808 b", "9223372036854775807 b", "20000 a"]
    got, _ = run_windows(spark, lines, rule)
    assert (10000, "a", 1) in got


def test_a_distant_row_without_a_marker_closes_nothing(spark):
    # The second row lies in the year 2128.
    got, _ = run_windows(spark, ["10000 a", "5000000000000 c"], Markers(["a"]))
    assert got == []


def test_live_negative_times_and_seed(spark):
    lines = ["-25000 a", "-5000 b", "1000 c", "9000 e", "30000 f"]
    plain, _ = run_windows(spark, lines, BoundedDelay(3000))
    assert plain == [(-30000, "a", 1), (-10000, "b", 1), (0, "c", 1), (0, "e", 1)]
    seeded, _ = run_windows(spark, lines, BoundedDelay(3000, initial_max_ms=0))
    # The seeded maximum closes [-30 s, -20 s) before the first row.
    assert seeded == [(-10000, "b", 1), (0, "c", 1), (0, "e", 1)]


def test_copies_in_different_files_count_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{root}/in"
    os.makedirs(inbox)
    deliver(inbox, "a.json", relay(1, "10000 k") + relay(2, "10001 k"))
    deliver(inbox, "b.json", relay(2, "10001 k") + relay(3, "bad line"))
    run_to_end(live.start_event_key_counts(spark, inbox, f"{root}/t", f"{root}/ck"))
    assert rows(UpsertLog(f"{root}/t", ["key"]).latest(spark)) == [("k", 2)]


def test_upsert_log_rewrite_of_a_batch_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = UpsertLog(root, ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long")
    log.write_batch(first, 0)
    log.write_batch(first, 0)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert rows(log.latest(spark)) == [("a", 5), ("b", 1)]


def test_text_stream_resumes_without_rereading(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    os.makedirs(inbox)
    deliver(inbox, "d/one.txt", "x y\r\n\nz\n")
    run_to_end(live.start_text_lines(spark, inbox, out, ck))
    deliver(inbox, "d/two.txt", "last")
    run_to_end(live.start_text_lines(spark, inbox, out, ck))
    assert rows(read_results(spark, out), ["file_name", "line_no", "value"]) == [
        ("d/one.txt", 1, "x y"), ("d/one.txt", 2, ""), ("d/one.txt", 3, "z"), ("d/two.txt", 1, "last")
    ]


def test_counter_resumes_after_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ck = f"{root}/out", f"{root}/ck"
    for _ in range(2):
        run_to_end(start_files(counter_stream(spark, 2, 6), out, ck, trigger={"once": True}))
    got = rows(read_results(spark, out))
    assert got == [(s, o) for s in (0, 1) for o in range(6)]


def test_counter_range_continues_from_restore_points(spark):
    resume = spark.createDataFrame([(0, 10), (1, 3)], "shard int, resume_offset long")
    got = rows(counter_range(spark, 2, 4, resume))
    assert got == [(0, 10), (0, 11), (1, 3), (1, 4)]


def run_parts(spark, parts, schema, start):
    """Deliver each part as one Parquet file and run ``start`` after each (a restart each time)."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    os.makedirs(inbox)
    for i, part in enumerate(parts):
        staging = f"{root}/part{i}"
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(staging)
        [name] = [n for n in os.listdir(staging) if n.endswith(".parquet")]
        target = f"{inbox}/p{i:03d}.parquet"
        shutil.copyfile(f"{staging}/{name}", target)
        _clock[0] += 1
        os.utime(target, (_clock[0], _clock[0]))
        run_to_end(start(inbox, out, ck))
    return rows(read_results(spark, out))


KV = "seq bigint, key bigint, value bigint, arrived_at timestamp"


def test_count_window_survives_restart_mid_group(spark):
    data = [(i + 1, 1, v, None) for i, v in enumerate([3, 5, 7, 4, 2])]
    for cut in (1, 2, 3, 4):
        got = run_parts(spark, [data[:cut], data[cut:]], KV,
                        lambda i, o, c: live.start_count_window_avg(spark, i, o, c))
        assert got == [(1, 0, 4), (1, 1, 5)], cut


def test_count_window_nulls_and_negative_sums_live(spark):
    data = [(1, 7, -3, None), (2, 7, None, None), (3, 7, -4, None), (4, 8, 9, None)]
    got = run_parts(spark, [data[:2], data[2:]], KV,
                    lambda i, o, c: live.start_count_window_avg(spark, i, o, c))
    assert got == [(7, 0, -3)]


def test_running_sum_same_for_any_cut(spark):
    data = [(i + 1, i % 3, None if i % 5 == 0 else i * 7 - 20, None) for i in range(30)]
    totals, want = {}, []
    for seq, key, value, _ in data:
        totals[key] = totals.get(key, 0) + (value or 0)
        want.append((seq, key, value, totals[key]))
    for cuts in ([30], [10, 20], [1, 2, 27]):
        parts, at = [], 0
        for n in cuts:
            parts.append(data[at:at + n])
            at += n
        got = run_parts(spark, parts, KV, lambda i, o, c: live.start_running_sums(spark, i, o, c))
        assert got == sorted(want), cuts


def test_buffer_restored_and_released_once(spark):
    sr = "seq bigint, shard int, key string, value int, arrived_at timestamp"
    data = [(1, 0, "1", 1, None), (2, 0, "2", 2, None), (3, 0, "3", 3, None), (4, 0, "4", 4, None)]
    got = run_parts(spark, [data[:3], data[3:]], sr,
                    lambda i, o, c: live.start_buffered_sink(spark, i, o, c))
    assert got == [(1, 0, "1", 1, 0), (2, 0, "2", 2, 0), (3, 0, "3", 3, 1), (4, 0, "4", 4, 1)]


def test_upsert_log_compaction_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = UpsertLog(root, ["k"])
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    assert log.compact(spark) == 1
    log.write_batch(spark.createDataFrame([("b", 7), ("c", 1)], "k string, n long"), 2)
    assert rows(log.latest(spark)) == [("a", 2), ("b", 7), ("c", 1)]
    assert rows(log.latest(spark, through=1)) == [("a", 2), ("b", 1)]


def test_live_windows_ignore_a_copy_in_a_later_file(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out = f"{root}/in", f"{root}/out"
    os.makedirs(inbox)
    deliver(inbox, "f1.json", relay(1, "10000 a") + relay(2, "11000 a"))
    deliver(inbox, "f2.json", relay(2, "11000 a") + relay(3, "12000 b"))
    deliver(inbox, "f3.json", relay(4, "30000 c"))
    run_to_end(live.start_live_windows(spark, inbox, out, f"{root}/ck", BoundedDelay(3000), 10_000))
    got = rows(read_results(spark, out).select(F.unix_millis("window_start"), "key", "count"))
    assert got == [(10000, "a", 2), (10000, "b", 1)]


def test_split_running_sums_equal_batch_for_any_cut(spark):
    # Key 1 is hot, keys from 100 up are a cold tail.
    data = [(i + 1, 1 if i % 3 else 100 + i % 7, None if i % 11 == 0 else i - 15, None) for i in range(90)]
    totals, want = {}, []
    for seq, key, value, _ in data:
        totals[key] = totals.get(key, 0) + (value or 0)
        want.append((seq, key, value, totals[key]))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, state, ck = f"{root}/in", f"{root}/out", f"{root}/totals", f"{root}/ck"
    os.makedirs(inbox)
    for i, part in enumerate([data[:30], data[30:31], data[31:70], data[70:]]):
        staging = f"{root}/part{i}"
        spark.createDataFrame(part, KV).coalesce(1).write.parquet(staging)
        [name] = [n for n in os.listdir(staging) if n.endswith(".parquet")]
        target = f"{inbox}/p{i:03d}.parquet"
        shutil.copyfile(f"{staging}/{name}", target)
        _clock[0] += 1
        os.utime(target, (_clock[0], _clock[0]))
        if i % 2 == 1:
            run_to_end(live.start_running_sums_split(spark, inbox, out, state, ck, compact_every=2))
    got = rows(read_results(spark, out), ["seq", "key", "value", "running_total"])
    assert got == sorted(want)


def test_split_running_word_counts_equal_batch(spark):
    text = ["the a the", "", "b the  a", "the", "c the b"]
    data = [(i + 1, "f", i + 1, None, v) for i, v in enumerate(text)]
    seen, want = {}, []
    for line_id, _, _, _, v in data:
        for pos, w in enumerate([t for t in v.split(" ") if t], start=1):
            seen[w] = seen.get(w, 0) + 1
            want.append((line_id, pos, w, seen[w]))
    schema = "line_id bigint, file_name string, line_no int, arrived_at timestamp, value string"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, state, ck = f"{root}/in", f"{root}/out", f"{root}/totals", f"{root}/ck"
    os.makedirs(inbox)
    for i, part in enumerate([data[:2], data[2:3], data[3:]]):
        staging = f"{root}/part{i}"
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(staging)
        [name] = [n for n in os.listdir(staging) if n.endswith(".parquet")]
        target = f"{inbox}/p{i:03d}.parquet"
        shutil.copyfile(f"{staging}/{name}", target)
        _clock[0] += 1
        os.utime(target, (_clock[0], _clock[0]))
        run_to_end(live.start_running_word_counts_split(spark, inbox, out, state, ck, compact_every=2))
    got = rows(read_results(spark, out), ["line_id", "pos", "word", "count"])
    assert got == sorted(want)


def test_split_count_windows_equal_batch_for_any_cut(spark):
    data = [(i + 1, 1, v, None) for i, v in enumerate([3, 5, 7, 4, 2])]
    data += [(10 + i, 7 if i % 2 else 8, None if i % 5 == 0 else i * 3 - 20, None) for i in range(40)]
    per_key, want = {}, []
    for _, key, value, _ in sorted(data):
        if value is None:
            continue
        group = per_key.setdefault(key, [0, []])
        group[1].append(value)
        if len(group[1]) == 2:
            total = sum(group[1])
            want.append((key, group[0], abs(total) // 2 * (1 if total >= 0 else -1)))
            group[0] += 1
            group[1] = []
    for cuts in ([3, 10, 32], [1, 1, 43]):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        inbox, out, state, ck = f"{root}/in", f"{root}/out", f"{root}/state", f"{root}/ck"
        os.makedirs(inbox)
        at = 0
        for i, n in enumerate(cuts):
            staging = f"{root}/part{i}"
            spark.createDataFrame(sorted(data)[at:at + n], KV).coalesce(1).write.parquet(staging)
            at += n
            [name] = [f for f in os.listdir(staging) if f.endswith(".parquet")]
            target = f"{inbox}/p{i:03d}.parquet"
            shutil.copyfile(f"{staging}/{name}", target)
            _clock[0] += 1
            os.utime(target, (_clock[0], _clock[0]))
            run_to_end(live.start_count_window_avg_split(spark, inbox, out, state, ck, compact_every=2))
        got = rows(read_results(spark, out), ["key", "group_no", "avg"])
        assert got == sorted(want), cuts


SR = "seq bigint, shard int, key string, value int, arrived_at timestamp"


def _deliver_parts(spark, root, parts, schema):
    inbox = f"{root}/in"
    os.makedirs(inbox, exist_ok=True)
    for i, part in enumerate(parts):
        staging = f"{root}/part{i}"
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(staging)
        [name] = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        target = f"{inbox}/p{i:03d}.parquet"
        shutil.copyfile(f"{staging}/{name}", target)
        _clock[0] += 1
        os.utime(target, (_clock[0], _clock[0]))
        yield inbox


def test_split_buffer_releases_restored_rows_once(spark):
    data = [(1, 0, "1", 1, None), (2, 0, "2", 2, None), (3, 0, "3", 3, None), (4, 0, "4", 4, None)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for inbox in _deliver_parts(spark, root, [data[:3], data[3:]], SR):
        run_to_end(live.start_buffered_sink_split(spark, inbox, f"{root}/out", f"{root}/st", f"{root}/ck"))
    got = rows(read_results(spark, f"{root}/out"), ["seq", "batch_no"])
    assert got == [(1, 0), (2, 0), (3, 1), (4, 1)]


def test_split_buffer_equals_batch_for_any_cut(spark):
    random.seed(4)
    data = [(i + 1, random.choice([0, 0, 0, 1, 2]), f"k{i}", i, None) for i in range(60)]
    want, per_shard = [], {}
    for row in data:
        per_shard.setdefault(row[1], []).append(row)
    for shard, rs in per_shard.items():
        full = len(rs) - len(rs) % 3
        for r, row in enumerate(rs[:full], start=1):
            want.append((row[0], shard, (r - 1) // 3))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for inbox in _deliver_parts(spark, root, [data[:7], data[7:8], data[8:40], data[40:]], SR):
        run_to_end(live.start_buffered_sink_split(
            spark, inbox, f"{root}/out", f"{root}/st", f"{root}/ck", threshold=3, compact_every=2
        ))
    got = rows(read_results(spark, f"{root}/out"), ["seq", "shard", "batch_no"])
    assert got == sorted(want)


def test_few_tasks_look_up_the_files_of_a_micro_batch(spark, tmp_path):
    for n in range(100):
        deliver(str(tmp_path / "in"), f"{n}.txt", f"line {n}\n")
    query = live.start_text_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    run_to_end(query)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) < 100
    assert read_results(spark, str(tmp_path / "out")).count() == 100


def test_rows_of_a_frequent_word_stay_spread_in_later_micro_batches(spark, tmp_path):
    lines = spark.range(8_000).selectExpr(
        "id as line_id", "'f' as file_name", "int(id) as line_no", "timestamp '2024-01-01' as arrived_at", "'often' as value"
    )
    # As with too many words to broadcast and too many rows to gather in one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, settings):
        for half in (lines.where("line_id < 4000"), lines.where("line_id >= 4000")):
            half.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
            run_to_end(
                live.start_running_word_counts_split(
                    spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "totals"), str(tmp_path / "ck")
                )
            )
    out = read_results(spark, str(tmp_path / "out"))
    assert out.where("count = line_id + 1").count() == 8_000
    assert out.where("line_id >= 4000").select(F.input_file_name()).distinct().count() > 1


def test_spikes_of_many_keys_need_few_state_entries(spark, tmp_path):
    # Twelve values of 3,000 keys; the last one of every tenth key stands out.
    values = spark.range(36_000).selectExpr(
        "id as seq", "id % 3000 as key", "if(id >= 33000 and id % 10 = 0, -51, 5) as value", "timestamp '2024-01-01' as arrived_at"
    ).withColumn("value", F.col("value").cast("bigint"))
    entries = []
    for half in (values.where("seq < 20000"), values.where("seq >= 20000")):
        half.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        query = live.start_value_spikes(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"), state_partitions=2
        )
        entries += [p["stateOperators"][0]["numRowsTotal"] for p in run_to_end(query)]
    found = read_results(spark, str(tmp_path / "out"))
    assert rows(found, ["seq", "key", "value"]) == [(n, n - 33_000, -51) for n in range(33_000, 36_000, 10)]
    assert 0 < max(entries) < 3_000
