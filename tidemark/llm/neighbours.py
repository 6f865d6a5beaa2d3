"""The next row in a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_ranges(rows: DataFrame, ids: DataFrame, order: str, ranges: int) -> DataFrame:
    """Add ``range`` and ``guest``: descending ranges of about equally many rows.

    ``order`` is a whole number; nulls come last.  ``ids`` holds only that column
    of the same rows, to find the ranges without computing the others.  The rows that open a range
    also appear, with ``guest`` true, after the last row of the range before
    (those of the first range after the last one), so every row finds its
    successor, going round, inside its own range.
    """
    cuts = ids.stat.approxQuantile(order, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    cuts = sorted({int(c) for c in cuts})
    above = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col(order)) if cuts else None
    number = F.when(F.col(order).isNull(), len(cuts)).otherwise(F.array_size(above)) if cuts else F.lit(0)
    rows, ids = (df.withColumn("range", number.cast("int")) for df in (rows, ids))
    # One row per range.
    tops = sorted((r["range"], r["top"]) for r in ids.groupBy("range").agg(F.max(order).alias("top")).collect())
    if not tops:
        return rows.withColumn("guest", F.lit(False))
    top = F.create_map(*[F.lit(v) if v is not None else F.lit(None).cast("long") for pair in tops for v in pair])
    before = F.create_map(*[F.lit(v) for i, (at, _) in enumerate(tops) for v in (at, tops[i - 1][0])])
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.element_at(before, F.col("range")).alias("range"), F.lit(True).alias("guest"))
    opens = F.col(order).eqNullSafe(F.element_at(top, F.col("range")))
    return rows.withColumn("at", F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own)))).select(
        *[c for c in rows.columns if c != "range"], "at.range", "at.guest"
    )


def following(column: str, order: str, tie: str) -> Column:
    """The column's value in the next row of a frame made by ``order_ranges``."""
    return F.lead(column).over(Window.partitionBy("range").orderBy("guest", F.desc_nulls_last(order), tie))
