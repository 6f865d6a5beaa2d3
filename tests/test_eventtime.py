"""Watermark replay: the recorded runs, late rows, laws, and a brute-force check."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import eventtime
from tidemark.operators.eventtime import (
    BoundedDelay,
    Markers,
    classify_arrivals,
    watermark_ms,
    window_closing,
    window_counts,
)
from tidemark.operators.events import valid_events

from helpers import rows

W = 10_000


def events_of(spark, lines):
    """Valid events from ``"<ms> <key>"`` lines, ``seq`` from 1 in arrival order."""
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "seq long, value string")
    return valid_events(df)


def replay(events, rule, size=W):
    closing = window_closing(events, rule, size)
    return closing, classify_arrivals(events, closing, size)


BOUNDED_RUN = ["10000 a", "11000 a", "15000 a", "16000 b", "20000 b", "14000 b", "22999 a", "23000 a"]
MARKER_RUN = ["10000 a", "19999 b", "20000 a", "25000 b", "30000 b", "31000 b", "39999 c", "40000 a"]


@pytest.mark.parametrize("rule", [BoundedDelay(3000), BoundedDelay(3000, initial_max_ms=0)])
def test_bounded_run(spark, rule):
    closing, classified = replay(events_of(spark, BOUNDED_RUN), rule)
    emitted = rows(window_counts(classified, ("emitted",)))
    assert emitted == [(10000, "a", 3), (10000, "b", 2)]
    pending = rows(window_counts(classified, ("pending",)))
    assert pending == [(20000, "a", 2), (20000, "b", 1)]
    closers = {r["window_start_ms"]: r["close_seq"] for r in closing.collect()}
    assert closers == {10000: 8, 20000: None}


def test_marker_run(spark):
    events = events_of(spark, MARKER_RUN)
    closing, classified = replay(events, Markers(["a", "b"]))
    closing = eventtime.closer_details(events, closing)
    emitted = rows(window_counts(classified, ("emitted",)))
    assert emitted == [
        (10000, "a", 1), (10000, "b", 1),
        (20000, "a", 1), (20000, "b", 1),
        (30000, "b", 2), (30000, "c", 1),
    ]
    assert rows(window_counts(classified, ("pending",))) == [(40000, "a", 1)]
    closers = {r["window_start_ms"]: (r["close_seq"], r["close_key"]) for r in closing.collect()}
    assert closers[10000] == (2, "b") and closers[30000] == (8, "a")


def test_marker_example_non_marker_closes_nothing(spark):
    lines = ["10000 a", "19999 b", "39999 c", "40000 a"]
    _, classified = replay(events_of(spark, lines), Markers(["a", "b"]))
    assert rows(window_counts(classified, ("emitted",))) == [
        (10000, "a", 1), (10000, "b", 1), (30000, "c", 1)
    ]


def test_late_rows_in_replay(spark):
    lines = ["10000 a", "19000 a", "11000 a", "23000 a", "12000 x", "13000 y"]
    _, classified = replay(events_of(spark, lines), BoundedDelay(3000))
    assert rows(window_counts(classified, ("emitted",))) == [(10000, "a", 3)]
    late = rows(classified.where(F.col("status") == "late"), ["seq", "key", "close_seq"])
    assert late == [(5, "x", 4), (6, "y", 4)]


def test_seeded_closes_negative_windows_from_start(spark):
    lines = ["-25000 a", "-5000 b", "1000 c", "-15000 d", "9000 e"]
    events = events_of(spark, lines)
    _, seeded = replay(events, BoundedDelay(3000, initial_max_ms=0))
    status = {r["seq"]: (r["status"], r["close_seq"]) for r in seeded.collect()}
    # [-30 s, -20 s) and [-20 s, -10 s) end at or before -3 s: closed before any arrival.
    assert status[1] == ("late", None)
    assert status[4] == ("late", None)
    # [-10 s, 0) closes once an event reaches 3 s: 9000 e does.
    assert status[2] == ("emitted", 5)
    # [0, 10 s) would need 13 s.
    assert status[3] == ("pending", None) and status[5] == ("pending", None)
    _, plain = replay(events, BoundedDelay(3000))
    plain_status = {r["seq"]: r["status"] for r in plain.collect()}
    # Without the seed, -25000 a opens a window that 1000 c closes (1000 >= -20000 + 3000).
    assert plain_status[1] == "emitted"
    assert plain_status[4] == "late"


def brute_force(lines, rule, size=W):
    """Per valid arrival: (status, close_seq), by replaying the watermark row by row."""
    parsed = []
    for seq, line in enumerate(lines, start=1):
        head, _, rest = line.partition(" ")
        parsed.append((seq, int(head), rest.split(" ")[0]))
    wm = None
    top = rule.initial_max_ms if isinstance(rule, BoundedDelay) else None
    after = []
    for seq, ms, key in parsed:
        if isinstance(rule, BoundedDelay):
            top = ms if top is None else max(top, ms)
            wm = top - rule.delay_ms - 1
        elif key in rule.keys:
            wm = ms if wm is None else max(wm, ms)
        after.append(wm)
    start_wm = None
    if isinstance(rule, BoundedDelay) and rule.initial_max_ms is not None:
        start_wm = rule.initial_max_ms - rule.delay_ms - 1
    out = {}
    for seq, ms, key in parsed:
        end = ms - ms % size + size
        if start_wm is not None and start_wm >= end - 1:
            out[seq] = ("late", None)
            continue
        close = next((s for (s, _, _), w in zip(parsed, after) if w is not None and w >= end - 1), None)
        if close is None:
            out[seq] = ("pending", None)
        else:
            out[seq] = ("emitted" if seq <= close else "late", close)
    return out


@pytest.mark.parametrize(
    "rule",
    [BoundedDelay(3000), BoundedDelay(0), BoundedDelay(3000, initial_max_ms=0), Markers(["a", "b"])],
)
def test_replay_matches_brute_force_on_many_ranges(spark, monkeypatch, rule):
    random.seed(7)
    lines, t = [], -30_000
    for _ in range(400):
        t += random.randint(0, 900)
        ms = t - random.choice([0, 0, 0, 500, 2500, 4000, 12000, 40000])
        lines.append(f"{ms} {random.choice('aabcdeA')}")
    # Force the distributed suffix minimum over several ranges.
    monkeypatch.setattr(eventtime, "SINGLE_TASK_WINDOWS", 7)
    _, classified = replay(events_of(spark, lines), rule)
    got = {r["seq"]: (r["status"], r["close_seq"]) for r in classified.collect()}
    assert got == brute_force(lines, rule)


def test_watermark_trace_matches_running_max(spark):
    random.seed(3)
    lines = [f"{random.randint(-5000, 90000)} {random.choice('abz')}" for _ in range(300)]
    events = events_of(spark, lines)
    traced = {r["seq"]: r["watermark_ms"] for r in watermark_ms(events, BoundedDelay(3000)).collect()}
    marker = {r["seq"]: r["watermark_ms"] for r in watermark_ms(events, Markers(["a"])).collect()}
    top, mtop = None, None
    for seq, line in enumerate(lines, start=1):
        ms, key = int(line.split(" ")[0]), line.split(" ")[1]
        top = ms if top is None else max(top, ms)
        if key == "a":
            mtop = ms if mtop is None else max(mtop, ms)
        assert traced[seq] == top - 3001
        assert marker[seq] == mtop


def test_classes_partition_the_arrivals(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/event_lines.parquet")
    events = valid_events(lines)
    _, classified = replay(events, BoundedDelay(3000))
    counts = {r["status"]: r["count"] for r in classified.groupBy("status").count().collect()}
    assert sum(counts.values()) == events.count()
    assert set(counts) <= {"emitted", "late", "pending"}


SMALLEST, LARGEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(
    "rule", [BoundedDelay(3000), BoundedDelay(3000, initial_max_ms=0), Markers(["a", "b"])]
)
@pytest.mark.parametrize("size", [W, 2**13])
def test_extreme_times_follow_the_rules(spark, rule, size):
    lines = [f"{SMALLEST} x", f"{SMALLEST + 12_000} a", "5 a", f"{LARGEST} b", "7 c", f"{LARGEST - 1} d", f"{SMALLEST} y"]
    _, classified = replay(events_of(spark, lines), rule, size)
    got = {r["seq"]: (r["status"], r["close_seq"]) for r in classified.collect()}
    assert got == brute_force(lines, rule, size)


def test_all_configured_rules_replay_together(spark):
    random.seed(11)
    lines = [f"{i * 400 - random.choice([0, 0, 3000, 15000])} {random.choice('abc')}" for i in range(300)]
    configured = [
        ("delay", 10_000, 3_000, None, None),
        ("none", 5_000, None, None, None),
        ("seed", 10_000, 0, 20_000, None),
        ("marks", 20_000, None, None, ["a"]),
    ]
    rules = spark.createDataFrame(
        configured, "rule_name string, window_ms long, delay_ms long, initial_max_ms long, markers array<string>"
    )
    events = eventtime.with_rules(events_of(spark, lines), rules)
    by, size = ["rule_name"], F.col("window_ms")
    closing, _ = eventtime.window_closing_bounded(events, eventtime.ConfiguredRule(), size, by)
    classified = classify_arrivals(events, closing, size, by=by)
    got = {(r["rule_name"], r["seq"]): (r["status"], r["close_seq"]) for r in classified.collect()}
    for name, window, delay, initial, markers in configured:
        rule = BoundedDelay(delay or 0, initial) if markers is None else Markers(markers)
        for seq, expected in brute_force(lines, rule, window).items():
            assert got[name, seq] == expected, (name, seq)
