"""Starting stream jobs that resume from a checkpoint with exactly-once output.

A job's progress (source offsets, watermark, operator state) lives in its
``checkpointLocation``; restarting on the same location resumes where the
last committed micro-batch ended.  The file sink commits the files of a batch
in its own metadata log, so a batch re-run after a failure never duplicates
rows.  ``foreachBatch`` sinks get the batch id and must be idempotent for it
(see ``tidemark.streaming.sinks``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

SINGLE_OPERATOR_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
WATERMARK_POLICY_KEY = "spark.sql.streaming.multipleWatermarkPolicy"
# Queries that keep lists or values per key in their own state need this store.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply settings while a query starts; a started query keeps its own copy."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] | None = None,
    trigger: dict | None = None,
    name: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append ``df`` to a Parquet folder with the exactly-once file sink."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with session_settings(df.sparkSession, settings or {}):
        return writer.start()


def start_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Hand every micro-batch and its id to ``handle`` (which must be idempotent per id)."""
    writer = (
        df.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with session_settings(df.sparkSession, settings or {}):
        return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> list[dict]:
    """Wait for an ``availableNow`` query to finish; return its progress reports."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return list(query.recentProgress)
