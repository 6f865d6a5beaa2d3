"""Redelivered rows are removed with a state of few intervals; spikes and sessions at their limits."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from helpers import rows
from pyspark.sql import functions as F
from test_live_tables import _relay, folder
from test_streaming import deliver

from tidemark.operators.sessions import sessions
from tidemark.plans import live
from tidemark.sources.results import read_results
from tidemark.streaming.jobs import run_to_end
from tidemark.streaming.spikes import spikes


def test_copies_are_dropped_however_late_and_state_stays_small(spark):
    root = folder()
    job = (f"{root}/in", f"{root}/staged", f"{root}/ck")
    for part in range(3):
        fresh = range(part * 2000, part * 2000 + 2000)
        copies = [*range(0, part * 2000, 7), *fresh[::5]]
        deliver(f"{root}/in", f"{part}.json", "".join(_relay(seq, f"{seq} a") for seq in [*fresh, *copies]))
        run_to_end(live.start_event_ingest(spark, *job, state_partitions=2))
    staged = read_results(spark, job[1])
    assert staged.count() == 6000 and staged.select("seq").distinct().count() == 6000
    assert staged.where("valid and event_ms = seq and key = 'a' and arrived_at is not null").count() == 6000
    state = spark.read.format("statestore").option("stateVarName", "seen").load(job[2])
    assert state.count() == 16


def test_numbers_that_leave_gaps_take_few_state_entries(spark):
    root = folder()
    job = (f"{root}/in", f"{root}/staged", f"{root}/ck")
    for part in range(2):
        fresh = range(part * 50_000, part * 50_000 + 50_000, 100)
        copies = range(0, part * 50_000, 700)
        deliver(f"{root}/in", f"{part}.json", "".join(_relay(seq, f"{seq} a") for seq in [*fresh, *copies]))
        run_to_end(live.start_event_ingest(spark, *job, state_partitions=2))
    staged = read_results(spark, job[1])
    assert staged.count() == 1000 and staged.select("seq").distinct().count() == 1000
    state = spark.read.format("statestore").option("stateVarName", "seen").load(job[2])
    assert state.count() == 4


def test_copies_from_far_back_touch_few_state_entries(spark):
    root = folder()
    job = (f"{root}/in", f"{root}/staged", f"{root}/ck")
    numbers = range(0, 8_000_000, 40_000)
    for part in range(2):
        deliver(f"{root}/in", f"{part}.json", "".join(_relay(seq + 16 * part * (seq % 3), f"{seq} a") for seq in numbers))
        run_to_end(live.start_event_ingest(spark, *job, state_partitions=2))
    expected = {seq + 16 * part * (seq % 3) for part in range(2) for seq in numbers}
    assert sorted(r["seq"] for r in read_results(spark, job[1]).select("seq").collect()) == sorted(expected)
    state = spark.read.format("statestore").option("stateVarName", "seen").load(job[2])
    assert state.count() == 1


def test_spikes_compare_exactly_with_the_last_values():
    fives = [5, -5] * 5
    assert spikes(np.array([51, 50, -111]), fives, 10).tolist() == [True, False, False]
    assert spikes(np.array(fives + [-51]), [], 10).tolist() == [False] * 10 + [True]
    assert spikes(np.array([1, 9]), [0] * 9, 10).tolist() == [False, True]
    largest = -(2**63)
    assert spikes(np.array([largest]), [largest] + [0] * 9, 10).tolist() == [False]
    assert spikes(np.array([largest]), [largest + 1] + [0] * 9, 10).tolist() == [True]


@pytest.mark.parametrize("shift", [0, -(2**63) + 1, 2**63 - 3_700_000])
def test_sessions_end_after_too_long_a_silence(spark, shift):
    times = [("k", t + shift) for t in (0, 1_800_000, 3_600_001, 3_600_001)] + [("", 7), (None, 7), ("far", -(2**63)), ("far", 2**63 - 1)]
    df = spark.createDataFrame(times, "key string, event_ms long").repartition(3)
    found = rows(sessions(df, 1_800_000).select("key", (F.col("start_ms")), "end_ms", "count"))
    assert [r for r in found if r[0] == "k"] == [("k", shift, shift + 1_800_000, 2), ("k", shift + 3_600_001, shift + 3_600_001, 2)]
    assert [r[3] for r in found if r[0] != "k"] == [1, 1, 1, 1]
