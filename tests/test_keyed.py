"""Keyed totals, running totals, count windows, buffering and counter restore points."""

from __future__ import annotations

import random

from helpers import rows

from tidemark.operators import buffering, keyed
from tidemark.operators.snapshots import resume_offsets


def test_count_window_avg_reference_values(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])], "seq long, key long, value long")
    groups = keyed.count_window_groups(df)
    assert rows(keyed.count_window_avg(groups)) == [(1, 0, 4), (1, 1, 5)]
    assert rows(keyed.count_window_pending(groups)) == [(1, 1, 2)]


def test_count_window_avg_truncates_toward_zero_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, 7, -3), (2, 7, None), (3, 7, -4), (4, 8, 10**12), (5, 8, -1)],
        "seq long, key long, value long",
    )
    groups = keyed.count_window_groups(df)
    assert rows(keyed.count_window_avg(groups)) == [(7, 0, -3), (8, 0, (10**12 - 1) // 2)]
    assert rows(keyed.count_window_pending(groups)) == []


def test_running_sum_matches_brute_force_over_ranges(spark):
    random.seed(11)
    # Hot keys 1, 2 and 5 take most rows; keys from 100 up form a long, cold tail.
    keys = [1, 1, 1, 2, 5] + list(range(100, 160))
    data = [(i * 3 + 1, random.choice(keys), random.choice([None, 0, 4, -9, 10**9])) for i in range(600)]
    df = spark.createDataFrame(data, "seq long, key long, value long")
    got = {r["seq"]: r["running_total"] for r in keyed.running_sum(df, ranges=9).collect()}
    totals = {}
    for seq, key, value in data:
        totals[key] = totals.get(key, 0) + (value or 0)
        assert got[seq] == totals[key]


def test_keyed_sum_null_only_key(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5)], "key long, value long")
    assert rows(keyed.keyed_sum(df)) == [(1, None, 2), (2, 5, 1)]


def test_buffer_layouts(spark):
    def run(shards):
        data = [(i + 1, s, str(i + 1), i + 1) for i, s in enumerate(shards)]
        df = spark.createDataFrame(data, "seq long, shard int, key string, value int")
        numbered = buffering.number_buffered_rows(df, 2)
        released = rows(buffering.buffered_batches(numbered), ["seq", "batch_no"])
        pending = rows(buffering.buffered_pending(numbered), ["seq"])
        return released, pending

    assert run([0, 0, 0]) == ([(1, 0), (2, 0)], [(3,)])
    assert run([0, 1, 0]) == ([(1, 0), (3, 0)], [(2,)])
    assert run([0, 1, 2]) == ([], [(1,), (2,), (3,)])


def test_buffer_numbering_over_ranges(spark):
    random.seed(5)
    data = [(i + 1, random.choice([0, 0, 0, 1, 7]), f"k{i}", i) for i in range(501)]
    df = spark.createDataFrame(data, "seq long, shard int, key string, value int")
    numbered = buffering.number_buffered_rows(df, 3, ranges=6)
    got = {r["seq"]: (r["batch_no"], r["released"]) for r in numbered.collect()}
    per_shard = {}
    for seq, shard, _, _ in data:
        per_shard.setdefault(shard, []).append(seq)
    for seqs in per_shard.values():
        full = len(seqs) - len(seqs) % 3
        for r, seq in enumerate(seqs, start=1):
            assert got[seq] == ((r - 1) // 3, r <= full)


def test_resume_offsets(spark):
    # Made-up snapshots: run 1 has an unconfirmed latest checkpoint and a
    # task that saved two entries; run 2 never completed a checkpoint.
    snaps = [
        (1, 10, 1, 0, 0, 5, True),
        (2, 10, 2, 0, 0, 9, True),
        (3, 10, 3, 0, 0, 14, False),
        (4, 10, 2, 1, 0, 3, True),
        (5, 10, 2, 1, 1, 8, True),
        (6, 20, 1, 0, 0, 4, False),
    ]
    df = spark.createDataFrame(
        snaps, "snapshot_id long, run_id long, checkpoint_id long, shard int, entry_no int, next_offset long, completed boolean"
    )
    assert rows(resume_offsets(df)) == [(10, 0, 2, 9), (10, 1, 2, 8), (20, 0, None, 0)]
