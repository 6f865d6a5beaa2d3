"""Live stream jobs: each starts a Structured Streaming query on given folders.

Every job takes its input folder, output folder and checkpoint folder and
returns the started ``StreamingQuery``; ``state_partitions`` fixes the number
of state-store partitions when a checkpoint is first created (default: the
session's shuffle partitions); with the default ``availableNow``
trigger it processes what has arrived and stops, and starting it again on the
same checkpoint resumes after the last committed micro-batch.  Results are
appended once by the file sink or upserted through an ``UpsertLog``.

``start_event_ingest`` stages every arrival once, parsed and flagged
(the quarantine is its ``valid = false`` part), taking many files per
micro-batch.  ``start_live_windows`` reads the relayed lines itself and
drops copies before it judges which arrivals are late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.events import parse_event_line
from tidemark.functions.time import hour_start, ms_timestamp, window_end, window_start_ms
from tidemark.operators.candles import combine_candles, max_fall, single_candle
from tidemark.operators.eventtime import BoundedDelay, Rule, summary_ranges
from tidemark.operators.materialize import materialize
from tidemark.operators.reduce import Combine
from tidemark.operators.scan import Running, running_aggregate
from tidemark.operators.text import tokenize
from tidemark.session import bound_file_lookup
from tidemark.sources.counting import count_from
from tidemark.sources.results import read_results
from tidemark.sources.text import number_lines, stream_lines, stream_text
from tidemark.streaming import stateful
from tidemark.streaming.arrivals import distinct_arrivals
from tidemark.streaming.carried import CarriedBuffers, CarriedCountWindows, CarriedRunningTotals
from tidemark.streaming.events import EVENT_LINE_SCHEMA, ingest_stream, parse_arrivals, stream_event_lines
from tidemark.streaming.file_windows import FileWindows, read_marks, sets_watermark
from tidemark.streaming.jobs import STATE_STORE, run_to_end, start_batches, start_files
from tidemark.streaming.ranking import LiveRanking
from tidemark.streaming.reduced import LiveReduce
from tidemark.streaming.sinks import UpsertLog, write_batch
from tidemark.streaming.spikes import live_spikes
from tidemark.streaming.watermarks import files_read, same_form

KEYED_VALUES_SCHEMA = "seq bigint, key bigint, value bigint, arrived_at timestamp"
SINK_RECORDS_SCHEMA = "seq bigint, shard int, key string, value int, arrived_at timestamp"
TEXT_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no int, arrived_at timestamp, value string"
)


# Micro-batches after which an upserted table is written anew as a whole.
COMPACT_EVERY = 50
# Windows beyond the range of timestamps differ only in their milliseconds.
TUMBLING_COUNT_KEYS = ["window_start_ms", "key"]


def _partitions(n: int | None) -> dict[str, str]:
    return {} if n is None else {"spark.sql.shuffle.partitions": str(int(n))}


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream Parquet files arriving below ``path`` with a fixed schema, oldest first."""
    bound_file_lookup(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _arrivals(lines: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Parsed arrivals without copies; start the query with ``STATE_STORE``."""
    return ingest_stream(lines, redelivery_horizon) if redelivery_horizon else parse_arrivals(distinct_arrivals(lines))


def start_event_ingest(
    spark: SparkSession,
    lines_dir: str,
    staged_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    redelivery_horizon: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stage relayed event lines, copies removed, each flagged valid or not.

    Without a ``redelivery_horizon`` copies are recognised however late they come;
    the state holds intervals of ``seq``, so it stays small.
    """
    lines = stream_event_lines(spark, lines_dir, max_files_per_trigger=max_files_per_trigger)
    settings = STATE_STORE | _partitions(state_partitions)
    return start_files(_arrivals(lines, redelivery_horizon), staged_dir, checkpoint, trigger=trigger, settings=settings)


def start_live_windows(
    spark: SparkSession,
    lines_dir: str,
    results_dir: str,
    checkpoint: str,
    rule: Rule,
    size_ms: int,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = 1_000,
    trace_dir: str | None = None,
) -> StreamingQuery:
    """Append each window once, when ``rule``'s watermark closes it.

    The watermark moves after each relayed-line file, however many of them a
    micro-batch takes.  Copies are dropped by ``seq``.  Rows are appended under their
    batch id in ``results_dir`` (read the folder for the table); open windows are kept
    beside the checkpoint, and so is the watermark after each file unless a
    ``trace_dir`` is given.
    """
    lines = stream_event_lines(spark, lines_dir, max_files_per_trigger)
    file = [F.col("_metadata.file_modification_time").alias("file_time"), F.col("_metadata.file_path").alias("file_path")]
    arrivals = parse_arrivals(lines.select("*", *file)).where("valid")
    moves = arrivals.select("seq", "file_time", "file_path", "event_ms", "key", sets_watermark(rule).alias("sets_ms"))
    state = f"{checkpoint.rstrip('/')}/windows"
    handler = FileWindows(results_dir, f"{state}/open", trace_dir or f"{state}/watermarks", rule, size_ms)
    return start_batches(
        distinct_arrivals(moves, earliest=["file_time", "file_path"]), handler, checkpoint, output_mode="append",
        trigger=trigger, settings=STATE_STORE | _partitions(state_partitions),
    )


def follow_live_windows(
    spark: SparkSession,
    lines_dir: str,
    results_dir: str,
    checkpoint: str,
    trace_dir: str,
    rule: Rule,
    size_ms: int,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = 1_000,
) -> None:
    """Run ``start_live_windows`` to its end, with its watermark after each file in ``trace_dir``."""
    run_to_end(
        start_live_windows(
            spark, lines_dir, results_dir, checkpoint, rule, size_ms, trigger, state_partitions,
            max_files_per_trigger, trace_dir,
        )
    )


def watermark_trace(spark: SparkSession, lines_dir: str, checkpoint: str, trace_dir: str, size_ms: int) -> DataFrame:
    """``file_name, first_seq, watermark_ms`` for every file that the followed window job has read.

    ``first_seq`` is the file's smallest ``seq``.  The watermark is null until a
    valid line has come.  It doesn't depend on ``size_ms``.
    """
    lines = spark.read.schema(EVENT_LINE_SCHEMA).json(lines_dir)
    path = same_form(F.col("_metadata.file_path")).alias("file_path")
    files = lines.groupBy(path, F.col("_metadata.file_modification_time").alias("file_time")).agg(
        F.min("file_name").alias("file_name"), F.min("seq").alias("first_seq")
    )
    marks = read_marks(spark, trace_dir).select(same_form(F.col("file_path")).alias("file_path"), "watermark_ms")
    read = files.join(files_read(spark, checkpoint).select("file_path"), "file_path", "left_semi")
    placed = materialize(read.join(marks, "file_path", "left").withColumn("file_ms", F.unix_millis("file_time")))
    # A file without new valid lines leaves the watermark where it was.
    reached = Running("reached_ms", "max", F.col("watermark_ms"))
    order = [F.col("file_ms"), F.col("file_path")]
    traced = running_aggregate(placed, [], order, "file_ms", [reached], ranges=summary_ranges(placed.count()))
    return traced.select("file_name", "first_seq", F.col("reached_ms").alias("watermark_ms"))


def late_drop_count(
    spark: SparkSession, staged_dir: str, results_dir: str, rule: BoundedDelay, size_ms: int
) -> DataFrame:
    """Rows the live window job dropped as late so far: ``late_rows``.

    Compares what ``start_event_ingest`` staged with what ``start_live_windows``
    emitted: every arrival of a window that the watermark has passed is either
    counted in its result or was dropped.  So the number covers the whole life
    of both jobs, however many micro-batches they took.
    """
    events = read_results(spark, staged_dir).where(F.col("valid"))
    top = F.greatest(F.max("event_ms"), F.lit(rule.initial_max_ms)) if rule.initial_max_ms is not None else F.max("event_ms")
    passed = events.agg(F.try_subtract(top, F.lit(rule.delay_ms)).alias("ms")).scalar()
    end = F.try_add(window_start_ms(F.col("event_ms"), size_ms), F.lit(size_ms))
    closed = events.where(end <= passed).agg(F.count("*").alias("arrived"))
    counted = read_results(spark, results_dir).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("counted"))
    return closed.select((F.col("arrived") - counted.scalar()).alias("late_rows"))


def start_event_key_counts(
    spark: SparkSession,
    lines_dir: str,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    redelivery_horizon: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running count of valid events per key, upserted into ``table_dir``."""
    lines = stream_event_lines(spark, lines_dir, max_files_per_trigger)
    events = _arrivals(lines, redelivery_horizon).where(F.col("valid"))
    counts = events.groupBy("key").agg(F.count("*").alias("count"))
    return start_batches(
        counts, UpsertLog(table_dir, ["key"], COMPACT_EVERY).write_batch, checkpoint, trigger=trigger,
        settings=STATE_STORE | _partitions(state_partitions),
    )


def start_tumbling_counts(
    spark: SparkSession,
    lines_dir: str,
    table_dir: str,
    checkpoint: str,
    size_ms: int,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Window counts per key without a watermark; revised rows are upserted."""
    lines = stream_event_lines(spark, lines_dir, max_files_per_trigger)
    events = _arrivals(lines).where(F.col("valid"))
    start = window_start_ms(F.col("event_ms"), size_ms)
    counts = events.groupBy(start.alias("window_start_ms"), "key").agg(F.count("*").alias("count"))
    out = counts.select(
        "window_start_ms",
        ms_timestamp(F.col("window_start_ms")).alias("window_start"),
        window_end(F.col("window_start_ms"), size_ms).alias("window_end"),
        "key",
        "count",
    )
    log = UpsertLog(table_dir, TUMBLING_COUNT_KEYS, COMPACT_EVERY)
    return start_batches(
        out, log.write_batch, checkpoint, trigger=trigger, settings=STATE_STORE | _partitions(state_partitions)
    )


def start_keyed_sums(
    spark: SparkSession,
    values_dir: str,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Per-key totals and row counts of a keyed-values stream, upserted by key."""
    values = stream_table(spark, values_dir, KEYED_VALUES_SCHEMA, max_files_per_trigger)
    totals = values.groupBy("key").agg(
        F.sum("value").cast("bigint").alias("total"), F.count("*").alias("rows")
    )
    return start_batches(
        totals, UpsertLog(table_dir, ["key"], COMPACT_EVERY).write_batch, checkpoint, trigger=trigger,
        settings=_partitions(state_partitions),
    )


def start_running_sums(
    spark: SparkSession,
    values_dir: str,
    results_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """One row per arrival with its key's running total, appended once."""
    values = stream_table(spark, values_dir, KEYED_VALUES_SCHEMA).select("seq", "key", "value")
    return start_files(
        stateful.live_running_sum(values), results_dir, checkpoint, trigger=trigger,
        settings=_partitions(state_partitions),
    )


def start_running_sums_split(
    spark: SparkSession,
    values_dir: str,
    results_dir: str,
    totals_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
    compact_every: int = 20,
) -> StreamingQuery:
    """Running totals per arrival with hot keys split across tasks in each micro-batch.

    Rows are appended under their batch id in ``results_dir`` (read the folder
    for the table); per-key totals are carried in an upsert log in
    ``totals_dir``.
    """
    values = stream_table(spark, values_dir, KEYED_VALUES_SCHEMA, max_files_per_trigger)
    handler = CarriedRunningTotals(
        results_dir, totals_dir, "key", ["seq"], ["seq", "key", "value"], "running_total",
        value="value", compact_every=compact_every,
    )
    return start_batches(values, handler, checkpoint, output_mode="append", trigger=trigger)


def start_count_window_avg(
    spark: SparkSession,
    values_dir: str,
    results_dir: str,
    checkpoint: str,
    size: int = 2,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The count-window average per key, each average appended once."""
    values = stream_table(spark, values_dir, KEYED_VALUES_SCHEMA).select("seq", "key", "value")
    averages = stateful.live_count_window_avg(values, size=size)
    return start_files(averages, results_dir, checkpoint, trigger=trigger, settings=_partitions(state_partitions))


def start_buffered_sink(
    spark: SparkSession,
    records_dir: str,
    results_dir: str,
    checkpoint: str,
    threshold: int = 2,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The buffering sink: rows of each shard released in groups of ``threshold``."""
    records = stream_table(spark, records_dir, SINK_RECORDS_SCHEMA).select("seq", "shard", "key", "value")
    released = stateful.live_buffered_batches(records, threshold)
    return start_files(released, results_dir, checkpoint, trigger=trigger, settings=_partitions(state_partitions))


def start_text_lines(
    spark: SparkSession,
    text_dir: str,
    results_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Numbered lines of the text files arriving in ``text_dir``, each delivered once.

    Read the folder ``results_dir`` for ``file_name, line_no, value``.
    """
    lines = stream_lines(spark, text_dir, max_files_per_trigger)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch(number_lines(batch), results_dir, batch_id)

    return start_batches(lines, deliver, checkpoint, output_mode="append", trigger=trigger, settings=_partitions(state_partitions))


def start_word_counts(
    spark: SparkSession,
    text_dir: str,
    table_dir: str,
    checkpoint: str,
    normalize: bool = True,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Latest total of every word in the arriving text files, upserted by word."""
    lines = stream_text(spark, text_dir, max_files_per_trigger)
    tokens = tokenize(lines, "value", keep=(), normalize=normalize)
    counts = tokens.groupBy("word").agg(F.count("*").alias("count"))
    return start_batches(
        counts, UpsertLog(table_dir, ["word"], COMPACT_EVERY).write_batch, checkpoint, trigger=trigger,
        settings=_partitions(state_partitions),
    )


def start_running_word_counts(
    spark: SparkSession,
    lines_dir: str,
    results_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Every token occurrence of arriving lines with its word's running count."""
    lines = stream_table(spark, lines_dir, TEXT_LINES_SCHEMA)
    tokens = tokenize(lines, "value", keep=("line_id",))
    return start_files(
        stateful.live_running_word_count(tokens), results_dir, checkpoint, trigger=trigger,
        settings=_partitions(state_partitions),
    )


def start_running_word_counts_split(
    spark: SparkSession,
    lines_dir: str,
    results_dir: str,
    totals_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
    compact_every: int = 20,
) -> StreamingQuery:
    """Running word counts per token occurrence, frequent words split across tasks.

    Rows (``line_id, pos, word, count``) are appended under their batch id in
    ``results_dir``; per-word counts are carried in an upsert log in
    ``totals_dir``.
    """
    lines = stream_table(spark, lines_dir, TEXT_LINES_SCHEMA, max_files_per_trigger)
    tokens = tokenize(lines, "value", keep=("line_id",))
    handler = CarriedRunningTotals(
        results_dir, totals_dir, "word", ["line_id", "pos"], ["line_id", "pos", "word"], "count",
        compact_every=compact_every,
    )
    return start_batches(tokens, handler, checkpoint, output_mode="append", trigger=trigger)


def start_count_window_avg_split(
    spark: SparkSession,
    values_dir: str,
    results_dir: str,
    state_dir: str,
    checkpoint: str,
    size: int = 2,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
    compact_every: int = 20,
) -> StreamingQuery:
    """Count-window averages with hot keys split across tasks in each micro-batch.

    Averages (``key, group_no, avg``) are appended under their batch id in
    ``results_dir``; per-key ``(seen, open_sum)`` is carried in an upsert log
    in ``state_dir``.
    """
    values = stream_table(spark, values_dir, KEYED_VALUES_SCHEMA, max_files_per_trigger)
    handler = CarriedCountWindows(results_dir, state_dir, size=size, compact_every=compact_every)
    return start_batches(values, handler, checkpoint, output_mode="append", trigger=trigger)


def start_buffered_sink_split(
    spark: SparkSession,
    records_dir: str,
    results_dir: str,
    state_dir: str,
    checkpoint: str,
    threshold: int = 2,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
    compact_every: int = 20,
) -> StreamingQuery:
    """The buffering sink with hot shards split across tasks in each micro-batch.

    Released rows (``seq, shard, key, value, batch_no``) are appended under
    their micro-batch id in ``results_dir``; each shard's count and held rows
    are carried in an upsert log in ``state_dir``.
    """
    records = stream_table(spark, records_dir, SINK_RECORDS_SCHEMA, max_files_per_trigger)
    handler = CarriedBuffers(results_dir, state_dir, threshold, compact_every=compact_every)
    return start_batches(records, handler, checkpoint, output_mode="append", trigger=trigger)


def start_counters(
    spark: SparkSession,
    resumed: DataFrame,
    results_dir: str,
    checkpoint: str,
    values: int,
    per_batch: int,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count up from every task's ``resume_offset``, each value appended once.

    Every task ends after ``values`` values.  The checkpoint holds each task's next
    offset, so a restart goes on from there and ignores ``resumed``.
    """
    counted = count_from(spark, resumed, values, per_batch)
    return start_files(counted, results_dir, checkpoint, trigger=trigger or {"processingTime": "0 seconds"})


def top_words_by_hour(table_dir: str, size: int = 10) -> LiveRanking:
    """The table that ``start_top_words`` keeps."""
    return LiveRanking(table_dir, ["hour_start"], "word", size)


def start_top_words(
    spark: SparkSession,
    lines_dir: str,
    table_dir: str,
    checkpoint: str,
    size: int = 10,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The most frequent words of every hour (UTC) in which lines arrived, however late their file.

    Reads JSON lines holding ``arrived_at`` and ``value``.
    """
    lines = stream_event_lines(spark, lines_dir, max_files_per_trigger)
    tokens = tokenize(lines.withColumn("hour_start", hour_start(F.col("arrived_at"))), "value", keep=("hour_start",))
    counts = tokens.groupBy("hour_start", "word").agg(F.count("*").alias("count"))
    return start_batches(
        counts, top_words_by_hour(table_dir, size), checkpoint, trigger=trigger, settings=_partitions(state_partitions)
    )


def start_reduced_hours(
    spark: SparkSession,
    values_dir: str,
    table_dir: str,
    checkpoint: str,
    single: Sequence[Column],
    combine: Combine,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Values per key and arrival hour (UTC), reduced in order of arrival by ``combine``.

    ``single`` gives the partial result of one row, ``combine`` that of two
    neighbouring stretches (see ``operators.reduce``).  Null values are left out.
    """
    values = stream_table(spark, values_dir, KEYED_VALUES_SCHEMA, max_files_per_trigger).where("value is not null")
    rows = values.select(hour_start(F.col("arrived_at")).alias("hour_start"), "key", "seq", *single)
    handler = LiveReduce(table_dir, ["hour_start", "key"], combine, "seq")
    return start_batches(rows, handler, checkpoint, output_mode="append", trigger=trigger)


def start_value_candles(
    spark: SparkSession,
    values_dir: str,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Candles of every key and hour; read them with ``value_candles``."""
    single = single_candle(F.col("value"))
    return start_reduced_hours(spark, values_dir, table_dir, checkpoint, single, combine_candles, trigger, max_files_per_trigger)


def value_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    """``hour_start, key, open, high, low, close, max_fall`` as ``start_value_candles`` keeps them."""
    table = UpsertLog(table_dir, ["hour_start", "key"]).latest(spark)
    return table.withColumn("max_fall", max_fall(F.col("fall_bits"))).drop("fall_bits")


def start_value_spikes(
    spark: SparkSession,
    values_dir: str,
    alerts_dir: str,
    checkpoint: str,
    window: int = 10,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Values more than ``window`` times as large as their key's last ``window`` ones on average, appended once."""
    found = live_spikes(stream_table(spark, values_dir, KEYED_VALUES_SCHEMA, max_files_per_trigger), window)
    return start_files(found, alerts_dir, checkpoint, trigger=trigger, settings=STATE_STORE | _partitions(state_partitions))
