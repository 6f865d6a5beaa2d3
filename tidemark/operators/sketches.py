"""Approximate distinct counts and frequent items at bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: about 0.5 %, so two standard
# deviations stay within 1 %.  The sketch is a fixed 2^16 registers.
DISTINCT_RSD = 0.005


def approx_distinct(df: DataFrame, col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row, column ``distinct``: the estimated number of distinct ``col`` values."""
    return df.agg(F.approx_count_distinct(col, rsd).alias("distinct"))


def frequent_items(
    df: DataFrame,
    col: str,
    report_share: float = 0.001,
    candidate_share: float = 0.0005,
    with_total: bool = False,
) -> DataFrame:
    """Items with at least ``report_share`` of all rows, with their counts.

    Pass 1 runs Spark's frequent-items summary (Karp, Schenker and
    Papadimitriou), which keeps at most ``1 / candidate_share`` counters per
    task and merges them, so every item above ``candidate_share`` is a
    candidate.  The candidate set has that fixed bound, so pass 2 can test
    membership with a broadcast hash set while counting the total: it counts
    the candidates exactly and reports those reaching ``report_share``.
    Columns: ``<col>, est_count`` (and ``total``, the number of rows, with
    ``with_total``).
    """
    if not 0 < candidate_share <= report_share:
        raise ValueError("need 0 < candidate_share <= report_share")
    summary = df.select(col).stat.freqItems([col], support=candidate_share).first()
    candidates = [c for c in (summary[0] or []) if c is not None]
    is_candidate = F.col(col).isin(candidates) if candidates else F.lit(False)
    counted = df.groupBy(F.when(is_candidate, F.col(col)).alias(col)).agg(
        F.count("*").alias("est_count")
    )
    # At most one row per candidate plus the rest: a window over it is small.
    total = F.sum("est_count").over(Window.partitionBy())
    found = counted.withColumn("total", total).where(
        F.col(col).isNotNull() & (F.col("est_count") >= F.col("total") * report_share)
    )
    return found.select(col, "est_count", *(["total"] if with_total else []))
