"""Activity sessions: a key's events, split wherever it was silent for too long.

Events within one time slot as long as the allowed silence always share a
session.  So events are first counted per key and slot, combined before the shuffle, and
only the slots are put in order.  A key has at most as many of them as the time
span holds, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import window_start_ms


def sessions(events: DataFrame, silence_ms: int) -> DataFrame:
    """``key, start_ms, end_ms, count`` of each session of ``events`` (``event_ms, key``).

    An event belongs to the session of the one before it if it comes at most
    ``silence_ms`` later.  Events of equal time count each; null keys form sessions too.
    """
    slot = window_start_ms(F.col("event_ms"), silence_ms)
    slots = events.groupBy("key", slot.alias("slot")).agg(
        F.min("event_ms").alias("first"), F.max("event_ms").alias("last"), F.count("*").alias("n")
    )
    order = Window.partitionBy("key").orderBy("slot")
    before = F.lag("last").over(order)
    # A silence that exceeds 64 bits is too long as well; the first slot has none before it.
    starts = F.coalesce(F.try_subtract("first", before) > silence_ms, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int"))
    numbered = numbered.withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("key", "session")
        .agg(F.min("first").alias("start_ms"), F.max("last").alias("end_ms"), F.sum("n").alias("count"))
        .drop("session")
    )
