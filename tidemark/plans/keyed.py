"""Jobs over keyed values, sink records and counter snapshots.

* keyed totals and running totals of ``keyed_values`` in ``seq`` order;
* the count-window average: after every second non-null value of a key, the
  integer average of the two (truncated toward zero), then start over;
* replay of the buffering sink over ``sink_records``: groups of two per sink
  task, the unfinished group held back (or flushed);
* restore points of the counting source from ``counter_snapshots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import buffering, keyed
from tidemark.operators.snapshots import continued_offsets, resume_offsets
from tidemark.session import results_dir
from tidemark.sources.results import read_results, write_results
from tidemark.sources.tables import read_table

GROUP_SIZE = 2
BUFFER_THRESHOLD = 2
CONTINUED_VALUES = 1_000


def keyed_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per key: total of non-null values and number of rows."""
    return keyed.keyed_sum(read_table(spark, root, "keyed_values"))


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Every arrival with its key's running total so far."""
    values = read_table(spark, root, "keyed_values").select("seq", "key", "value")
    return keyed.running_sum(values)


def _groups(spark: SparkSession, root: str) -> DataFrame:
    values = read_table(spark, root, "keyed_values").select("seq", "key", "value")
    return keyed.count_window_groups(values, size=GROUP_SIZE)


def count_window_avg(spark: SparkSession, root: str) -> DataFrame:
    """Averages of every full group of two values per key, written to a result folder."""
    averages = keyed.count_window_avg(_groups(spark, root), GROUP_SIZE)
    path = results_dir(spark, "count_window_avg", root)
    write_results(averages, path)
    return read_results(spark, path)


def count_window_pending(spark: SparkSession, root: str) -> DataFrame:
    """Keyed state left at end of input: keys holding half a group."""
    return keyed.count_window_pending(_groups(spark, root), GROUP_SIZE)


def _buffered(spark: SparkSession, root: str) -> DataFrame:
    records = read_table(spark, root, "sink_records").select("seq", "shard", "key", "value")
    return buffering.number_buffered_rows(records, BUFFER_THRESHOLD)


def buffered_batches(spark: SparkSession, root: str) -> DataFrame:
    """Rows each sink task releases in groups of two, with their batch number."""
    return buffering.buffered_batches(_buffered(spark, root))


def buffered_pending(spark: SparkSession, root: str) -> DataFrame:
    """Rows still held in a sink task's buffer at end of input."""
    return buffering.buffered_pending(_buffered(spark, root))


def buffered_batches_flushed(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its batch number, the unfinished groups flushed at the end."""
    return buffering.buffered_batches(_buffered(spark, root), include_pending=True)


def counter_resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Where each task of each counter run resumes after a failure."""
    return resume_offsets(read_table(spark, root, "counter_snapshots"))


def counter_continuation(spark: SparkSession, root: str) -> DataFrame:
    """The next 1,000 values of every counter task after it resumes: ``run_id, shard, offset``."""
    return continued_offsets(counter_resume_offsets(spark, root), CONTINUED_VALUES)


KEYED_SUM_SQL = """
SELECT key, sum(value)::BIGINT AS total, count(*) AS rows FROM keyed_values GROUP BY key
"""

RUNNING_SUM_SQL = """
SELECT seq, key, value,
       coalesce(sum(value) OVER (PARTITION BY key ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT
           AS running_total
FROM keyed_values
"""

_GROUPS = """
WITH numbered AS (
    SELECT key, value, seq,
           (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 2 AS group_no
    FROM keyed_values WHERE value IS NOT NULL
),
groups AS (
    SELECT key, group_no, count(*) AS n, sum(value)::BIGINT AS total,
           arg_max(value, seq) AS last
    FROM numbered GROUP BY key, group_no
)
"""

COUNT_WINDOW_AVG_SQL = _GROUPS + """
SELECT key, group_no, CAST(trunc(total / 2) AS BIGINT) AS avg FROM groups WHERE n = 2
"""

COUNT_WINDOW_PENDING_SQL = _GROUPS + """
SELECT key, n AS pending_count, total AS pending_sum FROM groups WHERE n < 2
"""

_BUFFERED = """
WITH numbered AS (
    SELECT seq, shard, key, value,
           row_number() OVER (PARTITION BY shard ORDER BY seq) AS r,
           count(*) OVER (PARTITION BY shard) AS n
    FROM sink_records
)
"""

BUFFERED_BATCHES_SQL = _BUFFERED + """
SELECT seq, shard, key, value, (r - 1) // 2 AS batch_no FROM numbered WHERE r <= n - n % 2
"""

BUFFERED_PENDING_SQL = _BUFFERED + """
SELECT seq, shard, key, value FROM numbered WHERE r > n - n % 2
"""

BUFFERED_BATCHES_FLUSHED_SQL = _BUFFERED + """
SELECT seq, shard, key, value, (r - 1) // 2 AS batch_no FROM numbered
"""

COUNTER_RESUME_OFFSETS_SQL = """
WITH tasks AS (SELECT DISTINCT run_id, shard FROM counter_snapshots),
ranked AS (
    SELECT run_id, shard, checkpoint_id, next_offset,
           row_number() OVER (PARTITION BY run_id, shard
                              ORDER BY checkpoint_id DESC, entry_no DESC) AS k
    FROM counter_snapshots WHERE completed
)
SELECT t.run_id, t.shard, r.checkpoint_id, coalesce(r.next_offset, 0) AS resume_offset
FROM tasks t LEFT JOIN ranked r ON r.run_id = t.run_id AND r.shard = t.shard AND r.k = 1
"""

COUNTER_CONTINUATION_SQL = f"""
WITH resumed AS ({COUNTER_RESUME_OFFSETS_SQL})
SELECT run_id, shard, resume_offset + i AS "offset" FROM resumed, range(1000) AS r(i)
"""
