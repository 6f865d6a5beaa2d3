"""Tumbling event-time windows and batch replay of watermark rules.

Input is a table of valid arrivals with columns ``seq`` (arrival order,
unique), ``event_ms`` (event time in epoch milliseconds) and ``key``.  Windows
are ``[start, start + size)`` with ``start`` a multiple of the size, also for
negative times.

Three watermark rules exist:

* ``BoundedDelay(delay_ms, initial_max_ms=None)``: after each arrival the
  watermark is ``max(initial, largest event time so far) - delay - 1 ms``.
* ``Markers(keys)``: only arrivals whose key is a marker move the watermark,
  to the largest marker event time so far; before the first marker there is
  none.
* ``Conditional(condition, delay_ms=None)``: only arrivals that meet a condition
  of the user's own move the watermark, to their event time, or to
  ``delay_ms + 1 ms`` before it.

A window closes, for all keys at once, at the first arrival after which
``watermark >= end - 1 ms``; that arrival is counted first.  Arrivals of a
window after it closed are late.

**Replay without a global scan.**  The running maximum is monotone, so the
first arrival whose watermark reaches a threshold is simply the arrival with
the smallest ``seq`` among those whose own event time reaches it.  Each arrival
therefore closes every window up to a last one it can close, ``closes_upto``:

* bounded delay: windows with ``end <= event_ms - delay``;
* markers and conditions: windows with ``end <= emitted + 1``, where ``emitted``
  is the watermark that the arrival itself sets, if any.

The closing arrival of window ``s`` is the smallest ``(seq, ...)`` over
arrivals with ``closes_upto >= s``: a suffix minimum over window starts.  One
aggregation with map-side combining reduces the arrivals to one row per
window start, and the suffix minimum runs over that small table (spread over
ranges by ``running_aggregate`` when it is large).  Rows then join the
per-window result, broadcast when its row count allows.

**Many rules at once.**  ``with_rules`` repeats each arrival per configured
rule; the same two passes then run for all rules together, grouped by the
rule's name, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MIN_MS, window_start_ms
from tidemark.operators.materialize import join_by_size, materialize
from tidemark.operators.scan import Running, running_aggregate

EMITTED = "emitted"
LATE = "late"
PENDING = "pending"

# Summary tables (one row per window or delay) up to this many rows are scanned in one task.
SINGLE_TASK_WINDOWS = 1_000_000


def summary_ranges(rows: int) -> int:
    """In how many ranges a summary table of ``rows`` rows is scanned."""
    return max(1, -(-rows // SINGLE_TASK_WINDOWS))


@dataclass(frozen=True)
class BoundedDelay:
    """Watermark = max(initial, largest event time so far) - delay - 1 ms."""

    delay_ms: int
    initial_max_ms: int | None = None


@dataclass(frozen=True)
class Markers:
    """Watermark = largest event time of marker keys so far (exact key match)."""

    keys: tuple[str, ...]

    def __init__(self, keys) -> None:
        object.__setattr__(self, "keys", tuple(keys))


@dataclass(frozen=True)
class Conditional:
    """Watermark set only by arrivals meeting ``condition``, a column expression over the arrivals.

    It is the largest event time of these so far, or with ``delay_ms`` that time
    minus the delay and 1 ms.  Copies of an arrival must agree on the condition.
    """

    condition: Column
    delay_ms: int | None = None


@dataclass(frozen=True)
class ConfiguredRule:
    """The rule each row carries in its own columns (see ``with_rules``).

    ``markers`` not null makes it a marker rule, else it is a bounded delay
    (null: none) whose maximum may start at ``initial_max_ms``.
    """


Rule = BoundedDelay | Markers | Conditional | ConfiguredRule
RULE_NAME = "rule_name"


def with_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Every arrival once per row of ``rules``, with that row's columns added.

    ``rules`` (``rule_name, window_ms, delay_ms, initial_max_ms, markers``) is
    configuration: it travels to the tasks as one array value.
    """
    settings = F.struct(RULE_NAME, "window_ms", "delay_ms", "initial_max_ms", "markers")
    listed = rules.agg(F.collect_list(settings).alias("rules")).scalar()
    return events.withColumn("_rules", listed).select(*events.columns, F.inline("_rules"))


def tumbling_counts(events: DataFrame, size_ms: int) -> DataFrame:
    """Arrivals per window and key, ignoring arrival order (no watermark).

    Columns: ``window_start_ms, key, count``.
    """
    start = window_start_ms(F.col("event_ms"), size_ms)
    return events.groupBy(start.alias("window_start_ms"), "key").agg(F.count("*").alias("count"))


def _size(size_ms: int | Column) -> Column:
    return size_ms if isinstance(size_ms, Column) else F.lit(size_ms)


def _window_before(start: Column, size: Column) -> Column:
    """Start of the window before one, null before the first 64-bit time."""
    return F.when(start > MIN_MS, F.coalesce(F.try_subtract(start, size), F.lit(MIN_MS)))


def emitted_ms(rule: Markers | Conditional) -> Column:
    """The watermark that an arrival itself sets, null for one that sets none."""
    if isinstance(rule, Markers):
        return F.when(F.col("key").isin(list(rule.keys)), F.col("event_ms"))
    delayed = F.coalesce(F.try_subtract("event_ms", F.lit(rule.delay_ms + 1)), F.lit(MIN_MS)) if rule.delay_ms is not None else F.col("event_ms")
    return F.when(rule.condition, delayed)


def _closes_upto(rule: Rule, size: Column) -> Column:
    """Start of the last window an arrival closes, null when it closes nothing."""
    ms, key = F.col("event_ms"), F.col("key")

    def delayed(delay: Column) -> Column:
        return _window_before(window_start_ms(F.try_subtract(ms, delay), size), size)

    def reached(emitted: Column) -> Column:
        own = window_start_ms(emitted, size)
        return F.when(F.pmod(emitted, size) == size - 1, own).otherwise(_window_before(own, size))

    if isinstance(rule, BoundedDelay):
        return delayed(F.lit(rule.delay_ms))
    if isinstance(rule, Markers | Conditional):
        return reached(emitted_ms(rule))
    by_marker = reached(F.when(F.array_contains("markers", key), ms))
    by_delay = delayed(F.coalesce("delay_ms", F.lit(0)))
    return F.when(F.col("markers").isNotNull(), by_marker).otherwise(by_delay)


def _closed_from_start(rule: Rule, start: Column, size: Column) -> Column:
    """Whether the initial watermark already reaches the end of a window."""
    if isinstance(rule, BoundedDelay) and rule.initial_max_ms is not None:
        return start <= F.lit(rule.initial_max_ms - rule.delay_ms) - size
    if isinstance(rule, ConfiguredRule):
        reach = F.col("initial_max_ms") - F.coalesce("delay_ms", F.lit(0)) - size
        return F.col("markers").isNull() & F.coalesce(start <= reach, F.lit(False))
    return F.lit(False)


def watermark_ms(events: DataFrame, rule: Rule) -> DataFrame:
    """The watermark after every arrival, as column ``watermark_ms``.

    Runs a distributed running maximum in ``seq`` order.  For markers and
    conditions it is null before the first arrival that sets one.  It never falls below the smallest 64-bit
    number.
    """
    value = F.col("event_ms") if isinstance(rule, BoundedDelay) else emitted_ms(rule)
    scanned = running_aggregate(
        events, [], [F.col("seq")], "seq", [Running("_max_ms", "max", value)]
    )
    if isinstance(rule, BoundedDelay):
        top = F.col("_max_ms")
        if rule.initial_max_ms is not None:
            top = F.greatest(top, F.lit(rule.initial_max_ms))
        wm = F.coalesce(F.try_subtract(top, F.lit(rule.delay_ms + 1)), F.lit(MIN_MS))
    else:
        wm = F.col("_max_ms")
    return scanned.withColumn("watermark_ms", wm).drop("_max_ms")


def window_closing(events: DataFrame, rule: Rule, size_ms: int) -> DataFrame:
    """One row per window holding arrivals, with the ``seq`` of the arrival that closed it.

    See ``window_closing_bounded``, which also returns an upper bound of the
    result's row count.
    """
    return window_closing_bounded(events, rule, size_ms)[0]


def window_closing_bounded(
    events: DataFrame, rule: Rule, size_ms: int | Column, by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """``window_closing`` and an upper bound of its row count (windows and closer starts).

    Columns: ``*by, window_start_ms, close_seq, closed_from_start``; ``by``
    names the rule of each row when there are several.  Copies of an arrival
    may still be among the events: they change nothing here.  ``close_seq``
    is null when nothing closed the window or when it was closed before the
    first arrival (``closed_from_start``, only for a bounded delay whose
    maximum starts at ``initial_max_ms``).  Only fixed-width aggregates are
    used, so the pass over the arrivals is a hash aggregation with map-side
    combining.  The per-window table it derives from is materialised in the
    shared checkpoint folder, so using the result recomputes only a window
    over that small table.
    """
    size = _size(size_ms)
    own = window_start_ms(F.col("event_ms"), size)
    entries = events.select(
        *by,
        F.inline(
            F.array(
                F.struct(
                    own.alias("start"),
                    F.lit(True).alias("has_data"),
                    _closed_from_start(rule, own, size).alias("closed_from_start"),
                    F.lit(None).cast("bigint").alias("seq"),
                ),
                F.struct(
                    _closes_upto(rule, size).alias("start"),
                    F.lit(False).alias("has_data"),
                    F.lit(False).alias("closed_from_start"),
                    F.col("seq").alias("seq"),
                ),
            )
        ),
    ).where(F.col("start").isNotNull())
    per_start = materialize(
        entries.groupBy(*by, "start").agg(
            F.max("has_data").alias("has_data"),
            F.max("closed_from_start").alias("closed_from_start"),
            F.min("seq").alias("closer_seq"),
        )
    )
    n = per_start.count()
    suffix = running_aggregate(
        per_start,
        by,
        [F.col("start").desc()],
        -F.col("start").cast("double"),
        [Running("first_closer", "min", F.col("closer_seq"))],
        ranges=summary_ranges(n),
    )
    closing = suffix.where(F.col("has_data")).select(
        *by,
        F.col("start").alias("window_start_ms"),
        F.when(~F.col("closed_from_start"), F.col("first_closer")).alias("close_seq"),
        "closed_from_start",
    )
    return closing, n


def closer_details(events: DataFrame, closing: DataFrame) -> DataFrame:
    """Add ``close_ms`` and ``close_key``: the event time and key of each closing arrival.

    The closing arrivals are at most one per window; their ``seq`` values are
    materialised and, when few enough, broadcast to pick them out of the
    arrivals in one map-side pass.
    """
    seqs = materialize(
        closing.where(F.col("close_seq").isNotNull()).select(F.col("close_seq").alias("seq")).distinct()
    )
    # Copies of an arrival may be among the events.
    found = join_by_size(events.select("seq", "event_ms", "key"), seqs, on="seq", how="inner").distinct()
    return closing.join(
        found.select(
            F.col("seq").alias("close_seq"),
            F.col("event_ms").alias("close_ms"),
            F.col("key").alias("close_key"),
        ),
        on="close_seq",
        how="left",
    )


def classify_arrivals(
    events: DataFrame,
    closing: DataFrame,
    size_ms: int | Column,
    closing_rows: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``window_start_ms``, ``status`` and ``close_seq`` to every arrival.

    ``status`` is ``emitted`` when the window closed at this or a later
    arrival, ``late`` when it closed at an earlier one (or before the first
    arrival), and ``pending`` when it never closed.  ``closing_rows``, an upper
    bound of the closing table's rows, spares counting it for the broadcast
    check.
    """
    with_window = events.withColumn(
        "window_start_ms", window_start_ms(F.col("event_ms"), size_ms)
    )
    joined = join_by_size(
        with_window,
        closing.select(*by, "window_start_ms", "close_seq", "closed_from_start"),
        on=[*by, "window_start_ms"],
        how="left",
        small_rows=closing_rows,
    )
    status = (
        F.when(F.col("closed_from_start"), F.lit(LATE))
        .when(F.col("close_seq").isNull(), F.lit(PENDING))
        .when(F.col("seq") <= F.col("close_seq"), F.lit(EMITTED))
        .otherwise(F.lit(LATE))
    )
    return joined.withColumn("status", status).drop("closed_from_start")


def window_counts(classified: DataFrame, statuses: tuple[str, ...], by: Sequence[str] = ()) -> DataFrame:
    """Arrivals per window and key (and ``by``) among the given statuses.

    Columns: ``*by, window_start_ms, key, count``.
    """
    return (
        classified.where(F.col("status").isin(list(statuses)))
        .groupBy(*by, "window_start_ms", "key")
        .agg(F.count("*").alias("count"))
    )


def status_counts(classified: DataFrame, by: list[str]) -> DataFrame:
    """Numbers of ``emitted``, ``late`` and ``pending`` arrivals per group ``by``."""

    def n(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    grouped = classified.groupBy(*by) if by else classified
    return grouped.agg(n(EMITTED), n(LATE), n(PENDING))
