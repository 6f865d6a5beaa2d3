"""Jobs over the event-line stream: parsing, windows, watermarks and late data.

The reference settings are 10 s tumbling windows, a 3 s bounded delay, a
bounded delay whose running maximum starts at time 0, and marker keys ``a``
and ``b``.  A replay reads the lines twice: once to find the arrival that
closes each window, which copies of an arrival cannot change, and once to
compare the distinct arrivals with that small table.  Only jobs that scan
arrivals in order write them to a table first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_ms, hour_start, ms_timestamp, utc_date, window_end
from tidemark.operators.eventtime import (
    EMITTED,
    LATE,
    PENDING,
    RULE_NAME,
    BoundedDelay,
    Conditional,
    ConfiguredRule,
    Markers,
    Rule,
    classify_arrivals,
    closer_details,
    status_counts,
    tumbling_counts,
    watermark_ms,
    window_closing_bounded,
    window_counts,
    with_rules,
)
from tidemark.operators.events import rejected_lines, valid_events, valid_lines
from tidemark.operators.lateness import closed_window_totals, delays_for_late_share
from tidemark.operators.materialize import materialize
from tidemark.operators.sessions import sessions
from tidemark.operators.sketches import frequent_items
from tidemark.session import results_dir, scratch_dir
from tidemark.sources.results import read_results, write_results
from tidemark.sources.tables import read_table
from tidemark.streaming.sinks import UpsertLog

WINDOW_MS = 10_000
DELAY_MS = 3_000
BOUNDED = BoundedDelay(DELAY_MS)
SEEDED = BoundedDelay(DELAY_MS, initial_max_ms=0)
MARKERS = Markers(("a", "b"))
LAG_LIMIT_MS = 3_000
# Silence after which a key's next event opens a new session.
SILENCE_MS = 1_800_000
# Shares of late arrivals, per thousand, for which a delay is looked up.
LATE_LIMITS_PER_MILLE = (0, 1, 10, 20)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_lines")


def _staged_events(spark: SparkSession, root: str) -> DataFrame:
    """The valid arrivals written to a table, for jobs that read them several times."""
    path = scratch_dir(spark, "events")
    valid_events(_lines(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def _ts(ms_col: str) -> Column:
    return ms_timestamp(F.col(ms_col))


def _windows(counts: DataFrame, size_ms: int | Column = WINDOW_MS, by: tuple[str, ...] = ()) -> DataFrame:
    return counts.select(
        *by,
        _ts("window_start_ms").alias("window_start"),
        window_end(F.col("window_start_ms"), size_ms).alias("window_end"),
        "key",
        "count",
    )


@dataclass(frozen=True)
class Replay:
    """The closing arrival of each window and every arrival's class under a rule."""

    closing: DataFrame
    classified: DataFrame


def replay(spark: SparkSession, root: str, rule: Rule, size_ms: int = WINDOW_MS) -> Replay:
    """Replay ``rule`` over the event lines."""
    lines = _lines(spark, root)
    events = valid_events(lines, first=("arrived_at",))
    # A condition may depend on when an arrival first came; other rules don't mind copies.
    arrivals = events if isinstance(rule, Conditional) else valid_lines(lines)
    closing, bound = window_closing_bounded(arrivals, rule, size_ms)
    return Replay(closing, classify_arrivals(events, closing, size_ms, closing_rows=bound))


def _delivered(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    path = results_dir(spark, name, root)
    write_results(df, path)
    return read_results(spark, path)


def _closed_windows(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    return _windows(window_counts(replay(spark, root, rule).classified, (EMITTED,)))


def _window_job(spark: SparkSession, root: str, name: str, rule: Rule) -> DataFrame:
    """The whole job: invalid lines go to the quarantine, closed windows to their result folder."""
    event_line_rejects(spark, root)
    return _delivered(spark, root, name, _closed_windows(spark, root, rule))


def _late_rows(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    r = replay(spark, root, rule)
    return r.classified.where(F.col("status") == LATE).select(
        "seq",
        _ts("event_ms").alias("event_time"),
        "key",
        _ts("window_start_ms").alias("window_start"),
        "close_seq",
    )


def _pending_windows(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    r = replay(spark, root, rule)
    return _windows(window_counts(r.classified, (PENDING,)))


def _flushed_windows(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    r = replay(spark, root, rule)
    return _windows(window_counts(r.classified, (EMITTED, PENDING)))


def _arrival_classes(spark: SparkSession, root: str, rule: Rule) -> DataFrame:
    r = replay(spark, root, rule)
    return r.classified.select(
        "seq",
        _ts("event_ms").alias("event_time"),
        "key",
        _ts("window_start_ms").alias("window_start"),
        "status",
        "close_seq",
    )


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid arrivals as ``seq, event_time, key``; invalid lines go to the quarantine.

    ``event_time`` is null for a time beyond the range of timestamps.
    """
    event_line_rejects(spark, root)
    return valid_events(_lines(spark, root)).select("seq", _ts("event_ms").alias("event_time"), "key")


def event_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: invalid arrivals as ``seq, file_name, line_no, value`` as received."""
    rejects = rejected_lines(_lines(spark, root)).select("seq", "file_name", "line_no", "value")
    return _delivered(spark, root, "event_line_rejects", rejects)


def tumbling_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid arrivals per 10 s window and key, late ones included (no watermark)."""
    return _windows(tumbling_counts(valid_events(_lines(spark, root)), WINDOW_MS))


def event_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid arrivals per key over the whole stream."""
    events = valid_events(_lines(spark, root))
    return events.groupBy("key").agg(F.count("*").alias("count"))


def event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every key's events split into sessions where it was silent for more than 30 minutes."""
    return sessions(valid_events(_lines(spark, root)), SILENCE_MS)


def bounded_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows closed by the 3 s bounded-delay watermark, written to a result folder."""
    return _window_job(spark, root, "bounded_windows", BOUNDED)


def bounded_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals whose window the bounded-delay watermark had already closed."""
    return _late_rows(spark, root, BOUNDED)


def bounded_pending_windows(spark: SparkSession, root: str) -> DataFrame:
    """Window counts still held at end of input under the bounded delay."""
    return _pending_windows(spark, root, BOUNDED)


def bounded_windows_flushed(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-delay windows when end of input closes every open window."""
    return _flushed_windows(spark, root, BOUNDED)


def seeded_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows closed by the bounded delay whose running maximum starts at 0."""
    return _window_job(spark, root, "seeded_windows", SEEDED)


def seeded_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals under the seeded watermark, including windows closed from the start."""
    return _late_rows(spark, root, SEEDED)


def seeded_pending_windows(spark: SparkSession, root: str) -> DataFrame:
    """Window counts left open at end of input under the seeded watermark."""
    return _pending_windows(spark, root, SEEDED)


def marker_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows closed by marker arrivals (keys ``a`` and ``b``), written to a result folder."""
    return _window_job(spark, root, "marker_windows", MARKERS)


def clock_guarded_windows(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-delay windows that events dated after their own arrival cannot close."""
    # Event times are whole milliseconds, so comparing them with the arrival's millisecond is exact.
    not_ahead = F.col("event_ms") <= epoch_ms(F.col("arrived_at"))
    return _window_job(spark, root, "clock_guarded_windows", Conditional(not_ahead, DELAY_MS))


def marker_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals whose window a marker had already closed."""
    return _late_rows(spark, root, MARKERS)


def marker_pending_windows(spark: SparkSession, root: str) -> DataFrame:
    """Window counts no marker closed by end of input."""
    return _pending_windows(spark, root, MARKERS)


def marker_windows_flushed(spark: SparkSession, root: str) -> DataFrame:
    """Marker-closed windows when end of input closes every open window."""
    return _flushed_windows(spark, root, MARKERS)


def window_closers(spark: SparkSession, root: str) -> DataFrame:
    """Per window holding data, the arrival whose bounded-delay watermark closed it."""
    r = replay(spark, root, BOUNDED)
    return closer_details(valid_lines(_lines(spark, root)), r.closing).select(
        _ts("window_start_ms").alias("window_start"),
        window_end(F.col("window_start_ms"), WINDOW_MS).alias("window_end"),
        "close_seq",
        _ts("close_ms").alias("close_event_time"),
    )


def marker_window_closers(spark: SparkSession, root: str) -> DataFrame:
    """Per window holding data, the marker arrival that closed it."""
    r = replay(spark, root, MARKERS)
    return closer_details(valid_lines(_lines(spark, root)), r.closing).select(
        _ts("window_start_ms").alias("window_start"),
        window_end(F.col("window_start_ms"), WINDOW_MS).alias("window_end"),
        "close_seq",
        "close_key",
    )


def arrival_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every valid arrival as emitted, late or pending under the bounded delay."""
    return _arrival_classes(spark, root, BOUNDED)


def marker_arrival_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every valid arrival as emitted, late or pending under marker-closed windows."""
    return _arrival_classes(spark, root, MARKERS)


def bounded_watermark_trace(spark: SparkSession, root: str) -> DataFrame:
    """The bounded-delay watermark after every valid arrival."""
    traced = watermark_ms(_staged_events(spark, root), BOUNDED)
    return traced.select("seq", _ts("event_ms").alias("event_time"), "watermark_ms")


def marker_watermark_trace(spark: SparkSession, root: str) -> DataFrame:
    """The marker-driven watermark after every valid arrival (null before a marker)."""
    traced = watermark_ms(_staged_events(spark, root), MARKERS)
    return traced.select("seq", "key", "watermark_ms")


def late_share_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, arrivals emitted, late and pending under the bounded delay."""
    r = replay(spark, root, BOUNDED)
    return status_counts(r.classified, ["key"])


def late_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour (UTC): distinct arrivals, invalid lines and late valid arrivals."""
    r = replay(spark, root, BOUNDED)
    statuses = r.classified.select("arrived_at", "status").unionByName(
        rejected_lines(_lines(spark, root)).select("arrived_at", F.lit("invalid").alias("status"))
    )
    return statuses.groupBy(hour_start(F.col("arrived_at")).alias("hour_start")).agg(
        F.count("*").alias("arrivals"),
        F.count(F.when(F.col("status") == "invalid", 1)).alias("invalid"),
        F.count(F.when(F.col("status") == LATE, 1)).alias("late"),
    )


def event_lag_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key, how far event time trails arrival time (input to choosing a delay)."""
    arrivals = valid_events(_lines(spark, root), first=("arrived_at",))
    # A lag beyond 64 bits counts as the largest one.
    arrived = epoch_ms(F.col("arrived_at"))
    lag = F.coalesce(F.try_subtract(arrived, "event_ms"), F.lit(2**63 - 1))
    return arrivals.groupBy("key").agg(
        F.count("*").alias("arrivals"),
        F.max(lag).alias("max_lag_ms"),
        F.count(F.when(lag > LAG_LIMIT_MS, 1)).alias("behind_3s"),
    )


def replay_rules(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """Every arrival's class under every one of ``rules``, in the two passes of a single replay."""
    lines, by, size = _lines(spark, root), [RULE_NAME], F.col("window_ms")
    closing, bound = window_closing_bounded(with_rules(valid_lines(lines), rules), ConfiguredRule(), size, by)
    events = with_rules(valid_events(lines, first=("arrived_at",)), rules)
    return classify_arrivals(events, closing, size, closing_rows=bound, by=by)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watermark_rules")


def windows_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Closed windows of the window job under every configured watermark rule."""
    classified = replay_rules(spark, root, _rules(spark, root))
    counts = window_counts(classified, (EMITTED,), by=(RULE_NAME, "window_ms"))
    return _windows(counts, F.col("window_ms"), by=(RULE_NAME,))


def _status_counts_by_rule(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """Status counts of every rule, also of rules without arrivals."""
    counts = status_counts(replay_rules(spark, root, rules), [RULE_NAME])
    return rules.select(RULE_NAME).join(counts, RULE_NAME, "left").fillna(0, [EMITTED, LATE, PENDING])


def late_rows_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per configured rule, how many valid arrivals were emitted, late or pending."""
    return _status_counts_by_rule(spark, root, _rules(spark, root))


def late_share_by_rule_and_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per configured rule and arrival hour (UTC), valid arrivals and the late ones among them."""
    hour = hour_start(F.col("arrived_at")).alias("hour_start")
    return (
        replay_rules(spark, root, _rules(spark, root))
        .groupBy(RULE_NAME, hour)
        .agg(
            F.count("*").alias("valid_arrivals"),
            F.count(F.when(F.col("status") == LATE, 1)).alias("late"),
        )
    )


def results_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write bounded-delay windows partitioned by UTC date, twice, and read them back."""
    windows = _closed_windows(spark, root, BOUNDED).withColumn("window_date", utc_date(F.col("window_start")))
    path = results_dir(spark, "results_roundtrip", root)
    for _ in range(2):
        write_results(windows, path, partition_by=["window_date"])
    return read_results(spark, path).select("window_start", "window_end", "key", "count")


def delay_for_late_share(spark: SparkSession, root: str) -> DataFrame:
    """The smallest bounded delay that keeps late arrivals within 0, 1, 10 and 20 per thousand."""
    return delays_for_late_share(_staged_events(spark, root), LATE_LIMITS_PER_MILLE, WINDOW_MS)


def published_windows(spark: SparkSession, root: str) -> UpsertLog:
    """The results table that ``window_corrections`` publishes and repairs."""
    return UpsertLog(results_dir(spark, "published_windows", root), ["window_start_ms", "key"])


def window_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Closed windows and keys whose published count lacks late arrivals, with both counts.

    The published windows are written first and the complete counts merged in
    as a second revision; a rerun writes the same two revisions again.
    """
    totals = materialize(closed_window_totals(replay(spark, root, BOUNDED).classified))
    corrections = totals.where(F.col("complete_count") > F.col("published_count"))
    table = published_windows(spark, root)
    published = totals.where(F.col("published_count") > 0)
    table.write_batch(published.select("window_start_ms", "key", F.col("published_count").alias("count")), 0)
    table.write_batch(corrections.select("window_start_ms", "key", F.col("complete_count").alias("count")), 1)
    return corrections.select(
        _ts("window_start_ms").alias("window_start"),
        window_end(F.col("window_start_ms"), WINDOW_MS).alias("window_end"),
        "key",
        "published_count",
        "complete_count",
    )


# Candidate bounded delays for choosing one: from no delay to a minute.
CANDIDATE_DELAYS_MS = (0, 1_000, 3_000, 10_000, 60_000)


def late_rows_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate bounded delay: arrivals emitted, late and pending in 10 s windows.

    Shows what a longer delay buys (fewer late rows) against what it costs
    (more windows still open), to pick the delay of the window job.
    """
    delays = spark.createDataFrame([(d,) for d in CANDIDATE_DELAYS_MS], "delay_ms long")
    rules = delays.select(
        F.col("delay_ms").cast("string").alias(RULE_NAME),
        F.lit(WINDOW_MS).cast("long").alias("window_ms"),
        "delay_ms",
        F.lit(None).cast("long").alias("initial_max_ms"),
        F.lit(None).cast("array<string>").alias("markers"),
    )
    counts = _status_counts_by_rule(spark, root, rules)
    return counts.select(F.col(RULE_NAME).cast("long").alias("delay_ms"), EMITTED, LATE, PENDING)


# Keys at or above this share of valid arrivals are reported as hot.
HOT_KEY_SHARE = 0.01


def hot_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least 1 % of valid arrivals: ``key, count, share``.

    Hot keys are the ones that overload a single task in keyed work; this
    report tells where range splitting or salting is needed.  Candidates come
    from a bounded frequent-items summary and are then counted exactly.
    """
    events = valid_events(_lines(spark, root))
    found = frequent_items(events, "key", HOT_KEY_SHARE, HOT_KEY_SHARE / 2, with_total=True)
    return found.select(
        "key", F.col("est_count").alias("count"), (F.col("est_count") / F.col("total")).alias("share")
    )
