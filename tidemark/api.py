"""The operator surface in one place; each picks its batch or live form.

Functions taking a DataFrame look at ``df.isStreaming``: on a table they run
the batch operator, on a stream the live one.  Watermark rules are values made
by ``bounded`` and ``punctuated``; both take a condition on the input's own
columns that decides which rows move the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.events import parse_event_line
from tidemark.functions.time import ms_timestamp, window_end
from tidemark.operators import buffering, eventtime, keyed
from tidemark.operators.eventtime import BoundedDelay, Conditional, Markers, Rule
from tidemark.operators.reduce import reduce_groups
from tidemark.operators.text import tokenize as _tokenize
from tidemark.operators.text import word_counts
from tidemark.sources.counter import counter_range, counter_stream
from tidemark.sources.results import write_results as _write_batch
from tidemark.sources.text import read_lines, stream_lines
from tidemark.streaming import stateful
from tidemark.streaming.jobs import start_files
from tidemark.streaming.windows import live_window_counts, window_settings

__all__ = [
    "bounded",
    "buffered_batches",
    "classify_arrivals",
    "count_window_avg",
    "counter_range",
    "counter_stream",
    "keyed_sum",
    "parse_events",
    "punctuated",
    "read_lines",
    "reduce_groups",
    "run_stream",
    "running_sum",
    "stream_lines",
    "tokenize",
    "tumbling_sum",
    "word_counts",
    "write_results",
]


def bounded(delay_ms: int, initial_max_ms: int | None = None, when: Column | None = None) -> BoundedDelay | Conditional:
    """Watermark = max(initial, largest event time) - delay - 1 ms.

    With ``when``, only rows that meet this condition count towards the largest time.
    """
    if when is None:
        return BoundedDelay(delay_ms, initial_max_ms)
    if initial_max_ms is not None:
        raise ValueError("a condition cannot be combined with an initial maximum")
    return Conditional(when, delay_ms)


def punctuated(markers: Sequence[str] | Column) -> Markers | Conditional:
    """Watermark = largest event time of the markers: rows with one of these keys, or meeting a condition."""
    return Conditional(markers) if isinstance(markers, Column) else Markers(tuple(markers))


def parse_events(df: DataFrame, col: str = "value", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Valid ``"<ms> <key>"`` lines as ``*keep, event_ms, event_time, key``; invalid ones dropped."""
    p = parse_event_line(F.col(col))
    return df.where(p.valid).select(
        *keep, p.event_ms.alias("event_ms"), ms_timestamp(p.event_ms).alias("event_time"), p.key.alias("key")
    )


def tokenize(df: DataFrame, col: str = "value", normalize: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token (``*keep, pos, word``), batch or live."""
    return _tokenize(df, col, keep, normalize=normalize)


def keyed_sum(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, total, rows``; on a stream, run it in update mode (an upsert sink)."""
    return keyed.keyed_sum(df, key, value)


def running_sum(df: DataFrame, key: str = "key", value: str = "value", order: str = "seq") -> DataFrame:
    """Every row with its key's running total of non-null values."""
    if df.isStreaming:
        return stateful.live_running_sum(df.select(order, key, value), key, value, order)
    return keyed.running_sum(df.select(order, key, value), key, value, order)


def count_window_avg(
    df: DataFrame, key: str = "key", value: str = "value", order: str = "seq", size: int = 2
) -> DataFrame:
    """``key, group_no, avg`` after every ``size`` non-null values of a key."""
    if df.isStreaming:
        return stateful.live_count_window_avg(df.select(order, key, value), key, value, order, size)
    return keyed.count_window_avg(keyed.count_window_groups(df, key, value, order, size), size)


def buffered_batches(
    df: DataFrame, threshold: int, shard: str = "shard", order: str = "seq", include_pending: bool = False
) -> DataFrame:
    """Rows released in groups of ``threshold`` per shard, with ``batch_no``."""
    if df.isStreaming:
        return stateful.live_buffered_batches(df, threshold, shard, order)
    numbered = buffering.number_buffered_rows(df, threshold, shard, order)
    return buffering.buffered_batches(numbered, include_pending)


def _events(
    df: DataFrame, key: str, time: str, order: str, rule: Rule | None, extra: Column | None = None
) -> tuple[DataFrame, Rule | None]:
    """Rename user columns to ``seq, event_ms, key``; ``time`` may be a timestamp or epoch ms.

    A rule's condition is evaluated on the user's columns first.
    """
    t = F.col(time)
    ms = F.unix_millis(t) if dict(df.dtypes)[time].startswith("timestamp") else t.cast("bigint")
    cols = [F.col(order).alias("seq"), ms.alias("event_ms"), F.col(key).alias("key")]
    if extra is not None:
        cols.append(extra.alias("_value"))
    if isinstance(rule, Conditional):
        cols.append(rule.condition.alias("_moves"))
        rule = Conditional(F.col("_moves"), rule.delay_ms)
    return df.select(*cols), rule


def tumbling_sum(
    df: DataFrame,
    size_ms: int,
    watermark: Rule | None = None,
    value: Column | None = None,
    key: str = "key",
    time: str = "event_ms",
    order: str = "seq",
    reduce: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Per window and key: the count of events, or their ``value`` reduced to one.

    ``reduce`` is any of Spark's aggregate functions, or a function that builds an
    expression of them, such as ``lambda v: F.max(v) - F.min(v)``; it must pass over
    nulls.  Spark combines partial results before the shuffle.  For a function in
    Python that combines two partial results, see ``reduce_groups``.

    ``time`` is a timestamp or epoch-millisecond column, ``order`` the arrival
    order.  Without a watermark every row counts; with one, only windows the
    rule closed are returned (replay on a table, live closing on a stream).
    On a stream without one, run it in update mode (an upsert sink).
    Output: ``window_start, window_end, key, total``.
    """
    df, watermark = _events(df, key, time, order, watermark, value)
    value = None if value is None else F.col("_value")
    if df.isStreaming and watermark is not None:
        live = live_window_counts(df, watermark, size_ms, value, reduce=reduce)
        measure = "count" if value is None else "total"
        return live.select("window_start", "window_end", "key", F.col(measure).alias("total"))
    measure = F.count("*") if value is None else reduce(value)
    if watermark is None:
        start = eventtime.window_start_ms(F.col("event_ms"), size_ms)
        grouped = df.groupBy(start.alias("window_start_ms"), "key").agg(measure.alias("total"))
    else:
        closing = eventtime.window_closing(df, watermark, size_ms)
        classified = eventtime.classify_arrivals(df, closing, size_ms)
        grouped = (
            classified.where(F.col("status") == eventtime.EMITTED)
            .groupBy("window_start_ms", "key")
            .agg(measure.alias("total"))
        )
    return grouped.select(
        ms_timestamp(F.col("window_start_ms")).alias("window_start"),
        window_end(F.col("window_start_ms"), size_ms).alias("window_end"),
        "key",
        "total",
    )


def classify_arrivals(
    df: DataFrame,
    size_ms: int,
    watermark: Rule,
    key: str = "key",
    time: str = "event_ms",
    order: str = "seq",
) -> DataFrame:
    """Every arrival as ``seq, event_ms, key, window_start_ms, status, close_seq``.

    ``status`` is ``emitted``, ``late`` or ``pending`` under the rule.
    """
    events, watermark = _events(df, key, time, order, watermark)
    closing = eventtime.window_closing(events, watermark, size_ms)
    return eventtime.classify_arrivals(events, closing, size_ms).drop("_moves")


def write_results(
    df: DataFrame, path: str, checkpoint: str | None = None, partition_by: Sequence[str] | None = None
) -> StreamingQuery | None:
    """Deliver rows to a Parquet folder: replaced on a table, appended once on a stream."""
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a stream needs a checkpoint folder")
        return start_files(df, path, checkpoint, partition_by=partition_by)
    _write_batch(df, path, partition_by=partition_by)
    return None


def run_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: Rule | None = None,
    partition_by: Sequence[str] | None = None,
) -> StreamingQuery:
    """Start an exactly-once, restartable file-sink job; ``trigger`` as ``DataStreamWriter.trigger``.

    Pass the window rule as ``watermark`` when ``df`` holds live windows, so the
    query starts with the settings they need.
    """
    settings = window_settings(watermark) if watermark is not None else None
    return start_files(df, path, checkpoint, partition_by=partition_by, trigger=trigger, settings=settings)

