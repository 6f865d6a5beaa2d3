"""Live rankings: the largest counts of every group, kept current by replacing whole groups.

A running count only grows.  An item outside a group's ranking can therefore enter
it only in a micro-batch that raises the item's own count, so the last ranking and
the counts revised since are all that the next one needs.  The ranking of a
group is one row of an ``UpsertLog``: readers see the old one or the new one,
never a mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize
from tidemark.streaming.sinks import UpsertLog


def top_items(counts: DataFrame, group: Sequence[str], item: str, size: int) -> DataFrame:
    """``*group, ranking``: up to ``size`` items of each group as ``{item, count}``, the largest first.

    Equal counts rank by item.  Every task keeps only its own best rows of a
    group before the shuffle, so a large group sends few rows.
    """
    order = Window.partitionBy(*group).orderBy(F.desc("count"), item)
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    ranked = F.sort_array(F.collect_list(F.struct("rank", item, "count")))
    return best.groupBy(*group).agg(ranked.alias("ranking"))


class LiveRanking:
    """``foreachBatch`` handler for revised ``*group, item, count`` rows of an update-mode count."""

    def __init__(self, path: str, group: Sequence[str], item: str, size: int, compact_every: int = 20):
        self.log = UpsertLog(path, group, compact_every)
        self.group, self.item, self.size = list(group), item, size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        revised = batch.select(*self.group, self.item, "count")
        # The table as of the batch before, so that repeating a batch gives the same ranking.
        if self.log.has_batches_before(batch_id):
            revised = materialize(revised)
            before = self.log.latest(spark, through=batch_id - 1, only=revised.select(*self.group).distinct())
            before = before.select(*self.group, F.inline("ranking")).drop("rank")
            revised = revised.unionByName(before).groupBy(*self.group, self.item).agg(F.max("count").alias("count"))
        self.log.write_batch(top_items(revised, self.group, self.item, self.size), batch_id)

    def table(self, spark) -> DataFrame:
        """``*group, rank, item, count`` as of the last micro-batch."""
        return self.log.latest(spark).select(*self.group, F.inline("ranking"))
