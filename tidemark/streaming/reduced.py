"""Live groups reduced by a function of the user's own, revised as rows arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.operators.reduce import Combine, reduce_groups
from tidemark.streaming.sinks import UpsertLog


class LiveReduce:
    """``foreachBatch`` handler that keeps ``*keys`` and the combined columns in an ``UpsertLog``.

    Each micro-batch is reduced by itself and then combined with what the log
    holds for its groups as of the batch before, so a repeated batch gives the same
    rows.  ``order`` must not decrease from one micro-batch to the next.
    """

    def __init__(self, path: str, keys: Sequence[str], combine: Combine, order: str, compact_every: int = 20):
        self.log = UpsertLog(path, keys, compact_every)
        self.keys, self.combine, self.order = list(keys), combine, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reduced = reduce_groups(batch, self.keys, self.combine, self.order)
        if self.log.has_batches_before(batch_id):
            reduced = materialize(reduced)
            before = self.log.latest(spark, through=batch_id - 1, only=reduced.select(*self.keys))
            both = before.withColumn("_age", F.lit(0)).unionByName(reduced.withColumn("_age", F.lit(1)))
            reduced = reduce_groups(both, self.keys, self.combine, "_age")
        self.log.write_batch(reduced, batch_id)
