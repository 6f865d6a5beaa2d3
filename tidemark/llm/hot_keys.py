"""Joins whose frequent keys are spread over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key counts as frequent beyond this share of all rows, so at most so many keys are frequent.
MOST_FREQUENT_KEYS = 1_000
# Keys with fewer rows are never split.
SMALLEST_PART = 1_000


def join_split(many: DataFrame, one: DataFrame, counts: DataFrame, key: str, spread: str) -> DataFrame:
    """Inner join of ``many`` with ``one``, which holds each ``key`` at most once.

    ``counts`` gives the number ``n`` of rows that a ``key`` has in ``many``.  The
    rows of a frequent key are dealt over parts by a hash of the column ``spread``,
    and its row in ``one`` is repeated for each part: at most twice
    ``MOST_FREQUENT_KEYS`` such copies, whatever the size of the tables.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    part_rows = max(SMALLEST_PART, total / MOST_FREQUENT_KEYS)
    frequent = F.broadcast(counts.where(F.col("n") > part_rows).select(key, F.ceil(F.col("n") / part_rows).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = many.join(frequent, key, "left").withColumn("part", F.pmod(F.xxhash64(spread), parts))
    copies = one.join(frequent, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.drop("parts").join(copies.drop("parts"), [key, "part"]).drop("part")
