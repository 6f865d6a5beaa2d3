"""Event jobs on small made-up tables: copies in several files, extreme times, repaired windows."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import rows
from pyspark.sql import functions as F

from tidemark.plans import events

T0 = dt.datetime(2026, 3, 2)


@pytest.fixture
def table(spark, tmp_path):
    """Writes ``(seq, file_name, value)`` rows as the event lines of a new folder."""

    def write(lines):
        df = spark.createDataFrame(
            [(seq, name, 1, T0 + dt.timedelta(seconds=i), value) for i, (seq, name, value) in enumerate(lines)],
            "seq long, file_name string, line_no int, arrived_at timestamp, value string",
        )
        df.write.parquet(f"{tmp_path}/event_lines.parquet")
        return str(tmp_path)

    return write


def test_one_arrival_in_two_files_counts_once(spark, table):
    root = table([(1, "f1", "10000 a"), (1, "f2", "10000 a"), (2, "f2", "oops"), (2, "f3", "oops"), (3, "f3", "11000 a")])
    assert rows(events.event_key_counts(spark, root)) == [("a", 2)]
    assert rows(events.late_share_by_key(spark, root)) == [("a", 0, 0, 2)]
    assert events.parse_event_lines(spark, root).count() == 2
    assert rows(events.event_line_rejects(spark, root)) == [(2, "f2", 1, "oops")]
    assert rows(events.event_lag_by_key(spark, root), ["key", "arrivals"]) == [("a", 2)]
    hours = events.late_share_by_hour(spark, root)
    assert rows(hours, ["arrivals", "invalid", "late"]) == [(3, 1, 0)]


def test_times_beyond_timestamps_are_valid(spark, table):
    root = table([(1, "f", "9223372036854775807 a"), (2, "f", "-9223372036854775808 a"), (3, "f", "9223372036854775 a"), (4, "f", "9 a")])
    assert rows(events.event_key_counts(spark, root)) == [("a", 4)]
    parsed = events.parse_event_lines(spark, root).select("seq", F.col("event_time").isNull().alias("beyond"))
    assert rows(parsed) == [(1, True), (2, True), (3, False), (4, False)]
    for job in (events.tumbling_count, events.bounded_windows_flushed, events.marker_windows_flushed):
        assert job(spark, root).agg(F.sum("count")).first()[0] <= 4
    assert events.window_closers(spark, root).select("close_seq").count() == 4


def test_corrections_repair_the_published_windows(spark, table):
    lines = ["10000 a", "23000 a", "11000 a", "12000 b", "40000 a"]
    root = table([(i, "f", line) for i, line in enumerate(lines)])
    for _ in range(2):
        found = events.window_corrections(spark, root)
        assert rows(found, ["key", "published_count", "complete_count"]) == [("a", 1, 2), ("b", 0, 1)]
        repaired = events.published_windows(spark, root).latest(spark)
        assert rows(repaired) == [(10000, "a", 2), (10000, "b", 1), (20000, "a", 1)]


def test_results_of_two_inputs_stay_readable(spark, table, tmp_path, data_root):
    first = events.bounded_windows(spark, f"{data_root}/sf0.001")
    before = first.count()
    events.bounded_windows(spark, table([(1, "f", "10000 a"), (2, "f", "23000 a")]))
    assert first.count() == before
