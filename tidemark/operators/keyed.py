"""Keyed aggregations: totals, running totals and count-window averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, running_aggregate


def keyed_sum(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, total, rows``: sum of non-null values (null if none) and row count.

    Sums are 64-bit; with ANSI mode an overflow raises instead of wrapping.
    """
    return df.groupBy(key).agg(
        F.sum(value).cast("bigint").alias("total"), F.count("*").alias("rows")
    )


def running_sum(
    df: DataFrame,
    key: str = "key",
    value: str = "value",
    order: str = "seq",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``running_total``: the key's sum of non-null values up to this row, 0 before."""
    return running_aggregate(
        df, [key], [F.col(order)], order, [Running("running_total", "sum", F.col(value))], ranges
    )


def count_window_groups(
    df: DataFrame,
    key: str = "key",
    value: str = "value",
    order: str = "seq",
    size: int = 2,
    ranges: int | None = None,
) -> DataFrame:
    """Per key, consecutive non-null values in ``order`` cut into groups of ``size``.

    Columns: ``key, group_no, n, total, last`` where ``n`` is the number of
    values in the group (``size`` for full groups), ``total`` their sum and
    ``last`` the group's last value.  Nulls fill nothing and reset nothing.
    """
    numbered = running_aggregate(
        df.where(F.col(value).isNotNull()),
        [key],
        [F.col(order)],
        order,
        [Running("_rn", "count", F.lit(1))],
        ranges,
    )
    return numbered.groupBy(
        F.col(key).alias("key"), F.expr(f"(_rn - 1) div {int(size)}").alias("group_no")
    ).agg(
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.max_by(value, order).alias("last"),
    )


def count_window_avg(groups: DataFrame, size: int = 2) -> DataFrame:
    """``key, group_no, avg`` for every full group; the average truncates toward zero."""
    return groups.where(F.col("n") == size).select(
        "key", "group_no", F.expr(f"total div {int(size)}").alias("avg")
    )


def count_window_pending(groups: DataFrame, size: int = 2) -> DataFrame:
    """Keys with an unfinished group: ``key, pending_count, pending_sum``."""
    return groups.where(F.col("n") < size).select(
        "key", F.col("n").alias("pending_count"), F.col("total").alias("pending_sum")
    )
