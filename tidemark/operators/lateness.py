"""Choosing a bounded delay from data, and repairing windows that lost late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import window_start_ms
from tidemark.operators.eventtime import EMITTED, PENDING, summary_ranges
from tidemark.operators.materialize import materialize
from tidemark.operators.scan import Running, running_aggregate

MAX_MS = 2**63 - 1


def delays_for_late_share(events: DataFrame, per_mille: Sequence[int], size_ms: int) -> DataFrame:
    """The smallest delay that keeps late arrivals within each limit: ``late_per_mille, delay_ms, late``.

    An arrival is late under a delay of ``D`` ms if an earlier arrival was at
    least ``D`` ms past the end of its window.  How far the largest time so far
    is past that end, the arrival's overrun, is therefore the largest delay
    under which it is late; counting arrivals per overrun answers every limit.
    ``events`` is read several times, so pass a written table.  Without
    arrivals all delays are 0.
    """
    total = events.count()
    traced = running_aggregate(events, [], [F.col("seq")], "seq", [Running("top_ms", "max", F.col("event_ms"))])
    end = F.try_add(window_start_ms(F.col("event_ms"), size_ms), F.lit(size_ms))
    overrun = F.coalesce(F.try_subtract("top_ms", end), F.lit(MAX_MS))
    counts = materialize(
        traced.where(F.col("top_ms") >= end).groupBy(overrun.alias("overrun")).agg(F.count("*").alias("n"))
    )
    late = running_aggregate(
        counts,
        [],
        [F.col("overrun").desc()],
        -F.col("overrun").cast("double"),
        [Running("as_far", "sum", F.col("n"))],
        ranges=summary_ranges(counts.count()),
    )

    def answer(limit: int):
        allowed = limit * total // 1000
        # The largest overrun that still leaves too many late arrivals, and those beyond it.
        last = F.max(
            F.when(F.col("as_far") > allowed, F.struct("overrun", (F.col("as_far") - F.col("n")).alias("late")))
        )
        return F.struct(
            F.lit(limit).alias("late_per_mille"),
            F.coalesce(F.try_add(last["overrun"], F.lit(1)), F.when(last.isNull(), F.lit(0)), F.lit(MAX_MS)).alias("delay_ms"),
            F.coalesce(last["late"], F.sum("n"), F.lit(0)).alias("late"),
        )

    answers = late.agg(F.array(*[answer(limit) for limit in per_mille]).alias("answers"))
    return answers.select(F.inline("answers"))


def closed_window_totals(classified: DataFrame) -> DataFrame:
    """Per closed window and key, what was published and what is complete.

    Columns: ``window_start_ms, key, published_count, complete_count``; the two
    differ where arrivals came too late.
    """
    return (
        classified.where(F.col("status") != PENDING)
        .groupBy("window_start_ms", "key")
        .agg(
            F.count(F.when(F.col("status") == EMITTED, 1)).alias("published_count"),
            F.count("*").alias("complete_count"),
        )
    )
