"""Ordered running aggregates that stay distributed, also for hot keys.

A running total per key in arrival order is naturally a window function
``partitionBy(key).orderBy(order)``.  That puts every row of a key into one
task, and a key may hold a third of all rows.  A global running maximum (a
watermark) is worse: ``Window.orderBy`` without a partition moves the whole
table into one task.

``running_aggregate`` instead cuts the order column into ``n`` ranges from
approximate quantiles and runs the window per ``(key, range)``.  A small
summary with one row per ``(key, range)`` carries the totals of earlier ranges,
and each row adds the carry of its range.  This is the classic two-level
parallel prefix scan:

1. One pass over the input counts the rows of each key and finds ``n - 1`` range
   bounds with ``percentile_approx``.  With one key column, only hot keys, which hold at
   least ``1 / (2 n)`` of the rows, are cut into ranges; every other key is one range.  The
   driver receives the bounds and at most ``2 n`` keys, a size fixed by ``n``.
2. Rows are hash-partitioned once by ``(key, range)``, and a window runs over each.
3. A summary of the keys that were cut gets an exclusive running combine per key,
   ordered by range, and is joined back on ``(key, range)``, where the rows already are.
   Without keys it has ``n`` rows and is broadcast.

Supported combines are ``sum``, ``count``, ``min`` and ``max``; ``min`` and
``max`` also work on structs, which carries a whole row (such as the arrival
that closes a window) through the scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

RANGE_COL = "_range"
KEY_COL = "_scan_key"
_KINDS = ("sum", "count", "min", "max")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` written to column ``name``.

    Nulls are ignored.  ``sum`` and ``count`` start at 0; ``min`` and ``max``
    are null until the first non-null value.
    """

    name: str
    kind: str
    value: Column

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def default_ranges(df: DataFrame) -> int:
    """Number of order ranges: four per shuffle partition of the session."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, 4 * parts)


def _bounds(by: Column, ranges: int) -> Column:
    """Approximate quantiles that cut ``by`` into ``ranges`` ranges of about equally many rows."""
    probs = [i / ranges for i in range(1, ranges)]
    return F.percentile_approx(by.cast("double"), probs, max(10_000, 20 * ranges)).alias("bounds")


def _order_range(df: DataFrame, by: Column, bounds: Sequence[float] | None) -> DataFrame:
    """Add ``RANGE_COL``: the number of the range between ``bounds`` that a row is in.

    A larger ``by`` never gets a smaller range number.
    """
    splits = sorted({b for b in bounds or [] if b is not None and math.isfinite(b)})
    if not splits:
        return df.withColumn(RANGE_COL, F.lit(0))
    probe = "_range_probe"
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=probe, outputCol=RANGE_COL, handleInvalid="keep"
    )
    out = bucketizer.transform(df.withColumn(probe, by.cast("double")))
    return out.withColumn(RANGE_COL, F.col(RANGE_COL).cast("int")).drop(probe)


def _local(kind: str, value: Column) -> Column:
    if kind == "sum":
        return F.sum(value)
    if kind == "count":
        return F.count(value)
    if kind == "min":
        return F.min(value)
    return F.max(value)


def _carry(kind: str, value: Column) -> Column:
    # Combining range totals: counts add up, so their carry is a sum.
    return F.sum(value) if kind in ("sum", "count") else _local(kind, value)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "min":
        return F.least(local, carry)
    return F.greatest(local, carry)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    range_by: str | Column,
    aggregates: Sequence[Running],
    ranges: int | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``, including the current row.

    ``order`` must be a total order within each key (ties make the frame
    ambiguous, as in any rows-based window).  ``range_by`` must be a numeric
    column that never decreases along ``order`` (usually its first column);
    it is cut into ``ranges`` ranges to spread hot keys.  Null keys form a
    group of their own.
    """
    keys = list(keys)
    n = default_ranges(df) if ranges is None else ranges
    if n <= 1:
        # Small inputs: one window per key, no range split.
        whole = Window.orderBy(*order)
        if keys:
            whole = Window.partitionBy(*keys).orderBy(*order)
        whole = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select(
            "*",
            *[
                _combine(a.kind, _local(a.kind, a.value).over(whole), F.lit(None)).alias(a.name)
                for a in aggregates
            ],
        )
    by = F.col(range_by) if isinstance(range_by, str) else range_by
    if len(keys) == 1:
        hot, bounds = _hot_keys(df, keys[0], by, n)
        if not hot:
            return running_aggregate(df, keys, order, range_by, aggregates, ranges=1)
        is_hot = F.coalesce(F.col(keys[0]).isin(hot), F.lit(False))
        ranged = _order_range(df, by, bounds).withColumn(RANGE_COL, F.when(is_hot, F.col(RANGE_COL)).otherwise(0))
        return _range_split(df.columns, ranged, ranged.where(is_hot), keys, order, aggregates)
    ranged = _order_range(df, by, df.agg(_bounds(by, n)).first()["bounds"])
    return _range_split(df.columns, ranged, ranged, keys, order, aggregates)


def _hot_keys(df: DataFrame, key: str, by: Column, ranges: int) -> tuple[list, list[float] | None]:
    """Keys holding at least ``1 / (2 * ranges)`` of the rows, and the bounds of the ranges, in one pass."""
    seen = Observation()
    watched = df.observe(seen, F.count("*").alias("rows"), _bounds(by, ranges))
    counts = watched.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col(key).isNotNull())
    largest = counts.orderBy(F.desc("_rows")).limit(2 * ranges).collect()
    least = max(1.0, seen.get["rows"] / (2 * ranges))
    return [r[key] for r in largest if r["_rows"] >= least], seen.get["bounds"]


def _range_split(
    columns: list[str],
    ranged: DataFrame,
    cut: DataFrame,
    keys: list[str],
    order: Sequence[Column],
    aggregates: Sequence[Running],
) -> DataFrame:
    """Scan each ``(key, range)`` and add the totals of earlier ranges of the rows in ``cut``."""
    # One struct column carries all keys: struct equality treats null fields as
    # equal, so the carry join stays a plain equi-join on the shuffle keys.
    group_cols = [KEY_COL, RANGE_COL] if keys else [RANGE_COL]
    if keys:
        ranged, cut = (d.withColumn(KEY_COL, F.struct(*[F.col(k) for k in keys])) for d in (ranged, cut))
    shuffled = ranged.repartition(*[F.col(c) for c in group_cols])

    local_w = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = shuffled.select(
        "*", *[_local(a.kind, a.value).over(local_w).alias(f"_local_{a.name}") for a in aggregates]
    )

    # Totals per (key, range) aggregate map-side before their own small shuffle.
    totals = cut.groupBy(*group_cols).agg(
        *[_local(a.kind, a.value).alias(f"_total_{a.name}") for a in aggregates]
    )
    carry_w = Window.orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        carry_w = Window.partitionBy(KEY_COL).orderBy(RANGE_COL).rowsBetween(
            Window.unboundedPreceding, -1
        )
    carries = totals.select(
        *[F.col(c).alias(f"_carry_key_{c}") for c in group_cols],
        *[
            _carry(a.kind, F.col(f"_total_{a.name}")).over(carry_w).alias(f"_carry_{a.name}")
            for a in aggregates
        ],
    )
    if not keys:
        # One row per range: a size fixed by the number of ranges.
        carries = F.broadcast(carries)
    cond = [local[c] == carries[f"_carry_key_{c}"] for c in group_cols]
    joined = local.join(carries, on=cond, how="left")
    return joined.select(
        *[local[c] for c in columns],
        *[
            _combine(a.kind, joined[f"_local_{a.name}"], joined[f"_carry_{a.name}"]).alias(a.name)
            for a in aggregates
        ],
    )
