"""Plan properties the operators rely on at scale, read from ``explain()``."""

from __future__ import annotations

import re

from tidemark.operators.eventtime import BoundedDelay, classify_arrivals, window_closing
from tidemark.operators.events import valid_events
from tidemark.operators.keyed import running_sum
from tidemark.operators.text import tokenize, word_counts


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def lines(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/event_lines.parquet")


def test_copy_removal_is_hashed_and_filtered_first(spark, data_root, capsys):
    plan = plan_of(valid_events(lines(spark, data_root)), capsys)
    assert "SortAggregate" not in plan
    # Only the two needed columns are read, and invalid lines are filtered before the shuffle.
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
    # The plan prints top-down, so the filter's RLIKE below the exchange runs before it.
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "RLIKE" in plan[exchange_at:]


def test_window_table_is_broadcast(spark, data_root, capsys):
    events = valid_events(lines(spark, data_root))
    closing = window_closing(events, BoundedDelay(3000), 10_000)
    plan = plan_of(classify_arrivals(events, closing, 10_000), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortAggregate" not in plan


def test_keyed_scan_never_moves_rows_to_one_partition(spark, capsys):
    df = spark.createDataFrame([(i, i % 3 if i % 4 else 1, i) for i in range(400)], "seq long, key long, value long")
    plan = plan_of(running_sum(df, ranges=8), capsys)
    # Single-partition exchanges may only carry the per-range summary, never rows.
    for line in plan.splitlines():
        if "Exchange SinglePartition" in line:
            raise AssertionError("rows of a keyed scan were moved to one partition")
    assert "SortAggregate" not in plan


def test_word_count_combines_map_side(spark, capsys):
    df = spark.createDataFrame([(1, "a b a"), (2, "b c")], "line_id long, value string")
    plan = plan_of(word_counts(tokenize(df, keep=())), capsys)
    assert re.search(r"HashAggregate\(keys=\[word#\d+\], functions=\[partial_count", plan)
