"""Restore points of a parallel counting source from its saved snapshots.

Each checkpoint of a run saves, per task (``shard``), a list of entries; the
last entry (largest ``entry_no``) holds the next offset the task would emit.
Only completed checkpoints can be restored, and ``checkpoint_id`` orders them
(write times may be late or missing, so they order nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resume_offsets(snapshots: DataFrame) -> DataFrame:
    """``run_id, shard, checkpoint_id, resume_offset`` for every task seen in a run.

    A task without a completed checkpoint resumes at 0 with a null
    ``checkpoint_id``.  Two hash aggregations with fixed-width orderings:
    per checkpoint the last entry (largest ``entry_no``), then per task the
    latest completed checkpoint.
    """
    completed = F.col("completed")
    per_checkpoint = snapshots.groupBy("run_id", "shard", "checkpoint_id").agg(
        F.max_by(
            F.when(completed, F.col("next_offset")), F.when(completed, F.col("entry_no"))
        ).alias("last_offset"),
        F.max(completed).alias("restorable"),
    )
    restorable_id = F.when(F.col("restorable"), F.col("checkpoint_id"))
    return per_checkpoint.groupBy("run_id", "shard").agg(
        F.max(restorable_id).alias("checkpoint_id"),
        F.coalesce(F.max_by("last_offset", restorable_id), F.lit(0).cast("bigint")).alias(
            "resume_offset"
        ),
    )


def continued_offsets(resumed: DataFrame, values: int) -> DataFrame:
    """The first ``values`` offsets each resumed task emits, from its ``resume_offset`` on."""
    steps = F.sequence(F.lit(0).cast("bigint"), F.lit(values - 1).cast("bigint"))
    return resumed.select("run_id", "shard", "resume_offset", F.explode(steps).alias("step")).select(
        "run_id", "shard", (F.col("resume_offset") + F.col("step")).alias("offset")
    )
