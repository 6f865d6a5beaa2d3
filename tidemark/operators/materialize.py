"""Materialising small intermediate tables and joining them by checked size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

# Largest number of rows, and of estimated bytes, of a side that a join may broadcast.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 16 << 20
# A value's bytes with their share of a row's overhead; nested values and texts are assumed to be short.
VALUE_BYTES = {"long": 8, "integer": 8, "double": 8, "timestamp": 8, "boolean": 8, "string": 40}
NESTED_BYTES = 200


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for small tables that several later steps read (window closing
    tables, per-range summaries): their lineage is cut, a lost executor does
    not recompute them, and counting them is cheap.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_by_size(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column | Sequence[Column],
    how: str = "inner",
    small_rows: int | None = None,
    limit_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is checked.

    ``small`` should be materialised (see ``materialize``) so that counting it
    costs little.  Beyond ``limit_rows``, or a size in bytes estimated from its
    columns, the join stays a shuffle join, which
    adaptive execution may still split for skewed keys.
    """
    rows = small.count() if small_rows is None else small_rows
    width = sum(VALUE_BYTES.get(f.dataType.typeName(), NESTED_BYTES) for f in small.schema)
    side = F.broadcast(small) if rows <= limit_rows and rows * width <= BROADCAST_BYTE_LIMIT else small
    return big.join(side, on=on, how=how)
