"""Event-line ingest: validate, parse, and drop redelivered copies.

An arrival is identified by ``seq``.  A redelivered copy repeats the line, but
may come in another file and at a later instant, so copies are removed on
``seq`` and the parsed line alone.  That grouping is a hash aggregation,
combined map-side before its shuffle, and invalid lines are gone before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import parse_event_line


def valid_lines(lines: DataFrame, value: str = "value", seq: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """``seq, event_ms, key, *keep`` of every valid line, redelivered copies included."""
    parsed = parse_event_line(F.col(value))
    return lines.where(parsed.valid).select(
        F.col(seq).alias("seq"), parsed.event_ms.alias("event_ms"), parsed.key.alias("key"), *keep
    )


def valid_events(lines: DataFrame, value: str = "value", seq: str = "seq", first: Sequence[str] = ()) -> DataFrame:
    """``seq, event_ms, key`` of every valid arrival, each ``seq`` once.

    Columns named in ``first`` are added with their smallest value among the
    copies, such as the instant an arrival first came in.
    """
    parsed = valid_lines(lines, value, seq, keep=first)
    if not first:
        return parsed.distinct()
    return parsed.groupBy("seq", "event_ms", "key").agg(*[F.min(c).alias(c) for c in first])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: invalid lines as received, each ``seq`` once, its first copy kept."""
    place = F.struct("arrived_at", "file_name", "line_no", "value")
    first = (
        lines.where(~parse_event_line(F.col("value")).valid)
        .groupBy("seq")
        .agg(F.min(place).alias("first"))
    )
    return first.select("seq", "first.file_name", "first.line_no", "first.value", "first.arrived_at")
