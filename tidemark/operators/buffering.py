"""Replay of a buffering sink that releases rows in groups of a fixed size.

Each sink task (``shard``) has one buffer, whatever the keys of its rows.  Rows
arrive in ``order`` and are numbered ``r = 1, 2, ...`` per shard; a group of
``threshold`` rows is released as ``batch_no = (r - 1) div threshold``.  The
unfinished last group waits in the buffer (the state a checkpoint must hold)
unless the run ends with a flush.

A shard may take a third of all rows, so the numbering uses the range-split
running count of ``running_aggregate`` rather than one window per shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import join_by_size, materialize
from tidemark.operators.scan import Running, running_aggregate


def number_buffered_rows(
    df: DataFrame,
    threshold: int,
    shard: str = "shard",
    order: str = "seq",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``batch_no`` and ``released`` (true when the row's group is full)."""
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    numbered = running_aggregate(
        df, [shard], [F.col(order)], order, [Running("_r", "count", F.lit(1))], ranges
    )
    # One row per shard: the shard totals are tiny and their size is checked.
    totals = materialize(df.groupBy(shard).agg(F.count("*").alias("_shard_rows")))
    joined = join_by_size(numbered, totals, on=shard, how="inner")
    full_rows = F.col("_shard_rows") - F.pmod(F.col("_shard_rows"), F.lit(threshold))
    return joined.select(
        *df.columns,
        F.expr(f"(_r - 1) div {int(threshold)}").alias("batch_no"),
        (F.col("_r") <= full_rows).alias("released"),
    )


def buffered_batches(numbered: DataFrame, include_pending: bool = False) -> DataFrame:
    """Released rows with their ``batch_no``; with ``include_pending`` also the held rows."""
    out = numbered if include_pending else numbered.where(F.col("released"))
    return out.drop("released")


def buffered_pending(numbered: DataFrame) -> DataFrame:
    """Rows still held in a buffer at the end of input."""
    return numbered.where(~F.col("released")).drop("released", "batch_no")
