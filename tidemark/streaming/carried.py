"""Keyed running totals whose hot keys are split across tasks in every micro-batch.

``applyInPandasWithState`` hands all rows of a key in a micro-batch to one
task.  ``CarriedRunningTotals`` is a ``foreachBatch`` handler that instead
runs the batch running aggregate on each micro-batch, which splits hot keys
into order ranges, and carries every key's total from batch to batch in an
``UpsertLog``:

1. carry = the totals table as of batch ``N - 1`` (an exact read of the log,
   so a re-run of batch ``N`` sees the same carry);
2. the carry joins the rows of batch ``N`` as each key's first row, so the running
   total includes it and no join gathers a hot key's rows in one task;
3. the rows are written under batch ``N`` (a re-run replaces them), then the
   new totals of the keys seen in batch ``N`` are logged under ``N``.

Every few batches the totals are compacted into a snapshot, so reading the
carry scans only the batches since.  Rows must arrive in ``order`` across
micro-batches, as a keyed stream does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.materialize import join_by_size, materialize
from tidemark.operators.scan import Running, running_aggregate
from tidemark.streaming.sinks import UpsertLog, write_batch


class CarriedRunningTotals:
    """``foreachBatch`` handler appending rows with their key's running total.

    ``value`` names the column to sum (nulls add nothing); without it rows are
    counted.  ``order`` lists the columns giving arrival order within a key;
    the first must be numeric and never decrease.  Output: ``columns`` and
    ``output``.
    """

    def __init__(
        self,
        results_dir: str,
        totals_dir: str,
        key: str,
        order: Sequence[str],
        columns: Sequence[str],
        output: str,
        value: str | None = None,
        compact_every: int = 20,
    ):
        self.results_dir = results_dir.rstrip("/")
        self.totals = UpsertLog(totals_dir, [key], compact_every)
        self.key, self.order, self.columns = key, list(order), list(columns)
        self.output, self.value = output, value

    def carry(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Totals of the batch's keys as of the batch before it, or None before any."""
        if not self.totals.has_batches_before(batch_id):
            return None
        keys = rows.select(self.key).distinct()
        return self.totals.latest(rows.sparkSession, through=batch_id - 1, only=keys).select(
            F.col(self.key), F.col("total").alias("_carry")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.columns).persist()
        try:
            measure = F.lit(1) if self.value is None else F.col(self.value)
            measured = rows.select("*", measure.cast("bigint").alias("_measure"), F.lit(True).alias("_new"))
            carry = self.carry(rows, batch_id)
            if carry is not None:
                carry = carry.persist()
                first = carry.select(self.key, F.col("_carry").alias("_measure"), F.lit(False).alias("_new"))
                measured = measured.unionByName(first, allowMissingColumns=True)
            place = F.when(F.col("_new"), F.col(self.order[0]).cast("double")).otherwise(F.lit(float("-inf")))
            running = running_aggregate(
                measured,
                [self.key],
                [F.col("_new"), *[F.col(c) for c in self.order]],
                place,
                [Running("_running", "sum", F.col("_measure"))],
            )
            out = running.where("_new").select(*self.columns, F.col("_running").cast("bigint").alias(self.output))
            write_batch(out, self.results_dir, batch_id)
            totals = measured.groupBy(self.key).agg(
                F.coalesce(F.sum("_measure"), F.lit(0)).cast("bigint").alias("total")
            )
            self.totals.write_batch(totals, batch_id)
            if carry is not None:
                carry.unpersist()
        finally:
            rows.unpersist()


class CarriedCountWindows:
    """``foreachBatch`` handler for count-window averages with hot keys split.

    The carried state per key is ``seen`` (non-null values so far) and
    ``open_sum`` (the sum of the unfinished group).  New values take positions
    ``seen + 1, seen + 2, ...``; position ``p`` is in group ``(p - 1) div
    size``, and the first new group continues the carried one.  Output:
    ``key, group_no, avg`` for every group completed in the batch.
    """

    def __init__(
        self,
        results_dir: str,
        state_dir: str,
        key: str = "key",
        value: str = "value",
        order: str = "seq",
        size: int = 2,
        compact_every: int = 20,
    ):
        self.results_dir = results_dir.rstrip("/")
        self.state = UpsertLog(state_dir, [key], compact_every)
        self.key, self.value, self.order, self.size = key, value, order, int(size)

    def carry(self, rows: DataFrame, batch_id: int) -> DataFrame:
        keys = rows.select(self.key)
        if self.state.has_batches_before(batch_id):
            return self.state.latest(rows.sparkSession, through=batch_id - 1, only=keys.distinct())
        return rows.sparkSession.createDataFrame([], keys.schema).select(
            self.key, F.lit(0).cast("bigint").alias("seen"), F.lit(0).cast("bigint").alias("open_sum")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        k, size = self.key, self.size
        rows = batch.select(self.order, k, self.value).where(F.col(self.value).isNotNull()).persist()
        try:
            carry = self.carry(rows, batch_id)
            numbered = running_aggregate(
                rows, [k], [F.col(self.order)], self.order, [Running("_rn", "count", F.lit(1))]
            ).join(carry, k, "left")
            positioned = numbered.select(
                k,
                self.value,
                F.coalesce(F.col("seen"), F.lit(0)).alias("seen"),
                F.coalesce(F.col("open_sum"), F.lit(0)).alias("open_sum"),
                (F.coalesce(F.col("seen"), F.lit(0)) + F.col("_rn")).alias("_p"),
            )
            groups = positioned.groupBy(
                k, F.expr(f"(_p - 1) div {size}").alias("group_no"), "seen", "open_sum"
            ).agg(F.count("*").alias("_n"), F.sum(self.value).alias("_total"))
            continues = F.col("group_no") == F.expr(f"seen div {size}")
            groups = groups.select(
                k,
                "group_no",
                "seen",
                (F.col("_n") + F.when(continues, F.expr(f"seen % {size}")).otherwise(0)).alias("n"),
                (F.col("_total") + F.when(continues, F.col("open_sum")).otherwise(0)).alias("total"),
                F.col("_n").alias("new"),
            ).persist()
            averages = groups.where(F.col("n") == size).select(
                k, "group_no", F.expr(f"total div {size}").alias("avg")
            )
            write_batch(averages, self.results_dir, batch_id)
            last = F.max_by(F.struct("n", "total"), "group_no")
            state = groups.groupBy(k).agg(
                F.first("seen").alias("seen"), F.sum("new").alias("added"), last.alias("last")
            ).select(
                k,
                (F.col("seen") + F.col("added")).cast("bigint").alias("seen"),
                F.when(F.col("last.n") < size, F.col("last.total")).otherwise(0).cast("bigint").alias("open_sum"),
            )
            self.state.write_batch(state, batch_id)
            groups.unpersist()
        finally:
            rows.unpersist()


class CarriedBuffers:
    """``foreachBatch`` handler for the buffering sink with hot shards split.

    The carried state per shard is ``seen`` (rows so far) and ``held``, the
    rows of its unfinished group (fewer than ``threshold``, a fixed bound).
    New rows take positions ``seen + 1, ...``; every row whose group is full
    is released with ``batch_no = (position - 1) div threshold``, held rows
    included.  Output: ``seq, shard, key, value, batch_no``.
    """

    def __init__(self, results_dir: str, state_dir: str, threshold: int = 2, compact_every: int = 20):
        if threshold < 1:
            raise ValueError("threshold must be at least 1")
        self.results_dir = results_dir.rstrip("/")
        self.state = UpsertLog(state_dir, ["shard"], compact_every)
        self.threshold = int(threshold)

    def carry(self, spark, batch_id: int) -> DataFrame:
        if self.state.has_batches_before(batch_id):
            return self.state.latest(spark, through=batch_id - 1)
        schema = (
            "shard int, seen bigint, "
            "held array<struct<seq:bigint,key:string,value:int,p:bigint>>"
        )
        return spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = self.threshold
        rows = batch.select("seq", "shard", "key", "value").persist()
        try:
            carry = self.carry(spark, batch_id)
            numbered = running_aggregate(
                rows, ["shard"], [F.col("seq")], "seq", [Running("_rn", "count", F.lit(1))]
            ).join(carry.select("shard", "seen"), "shard", "left")
            new = numbered.select(
                "seq", "shard", "key", "value",
                (F.coalesce(F.col("seen"), F.lit(0)) + F.col("_rn")).alias("p"),
            )
            held = carry.select("shard", F.explode("held").alias("h")).select(
                "h.seq", "shard", "h.key", "h.value", "h.p"
            )
            # One row per shard with new rows: as small as the sink's parallelism.
            totals = materialize(
                new.groupBy("shard").agg(F.max("p").alias("seen"))
            )
            both = join_by_size(new.unionByName(held), totals, on="shard", how="inner")
            full = F.col("seen") - F.pmod(F.col("seen"), F.lit(t))
            released = both.where(F.col("p") <= full).select(
                "seq", "shard", "key", "value", F.expr(f"(p - 1) div {t}").alias("batch_no")
            )
            write_batch(released, self.results_dir, batch_id)
            # Held rows per shard are fewer than the threshold: a bounded list.
            still_held = both.where(F.col("p") > full).groupBy("shard").agg(
                F.collect_list(F.struct("seq", "key", "value", "p")).alias("held")
            )
            state = totals.join(still_held, "shard", "left").select(
                "shard",
                "seen",
                F.coalesce(
                    F.col("held"), F.array().cast("array<struct<seq:bigint,key:string,value:int,p:bigint>>")
                ).alias("held"),
            )
            self.state.write_batch(state, batch_id)
        finally:
            rows.unpersist()
