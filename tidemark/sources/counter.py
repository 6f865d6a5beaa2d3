"""A parallel counting source that resumes from its checkpoint.

Each of ``shards`` tasks emits 0, 1, 2, ... (or continues from a restored
offset).  The live form is Spark's ``rate-micro-batch`` source, which emits a
fixed number of rows per micro-batch and records its position in the query
checkpoint: row ``v`` becomes ``shard = v % shards`` and ``offset = v div
shards``, so a restart continues every shard with no gap or repeat.  The batch
form numbers ``spark.range`` the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.materialize import join_by_size, materialize


def _check(shards: int, rows_per_batch: int) -> None:
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if rows_per_batch % shards:
        raise ValueError("rows_per_batch must be a multiple of shards")


def _numbered(df: DataFrame, shards: int, resume: DataFrame | None) -> DataFrame:
    out = df.select(
        F.pmod(F.col("value"), F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"value div {int(shards)}").alias("offset"),
    )
    if resume is None:
        return out
    start = materialize(resume.select("shard", F.col("resume_offset").alias("_start")))
    return join_by_size(out, start, on="shard", how="left").select(
        "shard", (F.col("offset") + F.coalesce(F.col("_start"), F.lit(0))).alias("offset")
    )


def counter_stream(
    spark: SparkSession, shards: int, rows_per_batch: int, resume: DataFrame | None = None
) -> DataFrame:
    """Live ``(shard, offset)`` rows, ``rows_per_batch`` per micro-batch.

    ``resume`` (``shard, resume_offset``), such as one run of
    ``operators.snapshots.resume_offsets``, makes each shard start from its
    restored offset instead of 0.
    """
    _check(shards, rows_per_batch)
    rate = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("numPartitions", shards)
        .load()
    )
    return _numbered(rate, shards, resume)


def counter_range(
    spark: SparkSession, shards: int, rows: int, resume: DataFrame | None = None
) -> DataFrame:
    """The first ``rows`` rows the counter would emit, as a batch DataFrame."""
    _check(shards, rows)
    return _numbered(spark.range(rows).withColumnRenamed("id", "value"), shards, resume)
