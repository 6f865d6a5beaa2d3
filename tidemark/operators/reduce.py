"""Groups reduced by a function of the user's own.

The function combines two partial results, an earlier and a later one, into one.
It gets many pairs at a time, as two DataFrames of equal length, so it works on
whole columns.  It must be associative: ``f(f(a, b), c) = f(a, f(b, c))``.

Without an order every task first combines what it has read, and only one row per
task and group is shuffled.  With an order, rows are first sorted into ranges of
group and order; a large group spreads over several ranges, whose partial results
then meet in order.  Either way no task holds all rows of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemark.session import ship_package

Combine = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def _combine_runs(table: pa.Table, keys: Sequence[str], values: Sequence[str], combine: Combine) -> pa.Table:
    """One row per run of equal keys: neighbours are combined in pairs until each run has one row."""
    new_run = np.zeros(len(table), dtype=bool)
    new_run[:1] = True
    for key in keys:
        codes = pc.dictionary_encode(table[key].combine_chunks(), null_encoding="encode").indices.to_numpy()
        new_run[1:] |= codes[1:] != codes[:-1]
    rows = np.arange(len(table))
    runs = np.cumsum(new_run)
    frame = table.select(values).to_pandas()
    while True:
        starts = np.flatnonzero(np.diff(runs, prepend=0))
        place = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
        left = np.flatnonzero((place[:-1] % 2 == 0) & (runs[:-1] == runs[1:]))
        if not len(left):
            break
        right = left + 1
        combined = combine(frame.iloc[left].reset_index(drop=True), frame.iloc[right].reset_index(drop=True))
        rest = np.ones(len(runs), dtype=bool)
        rest[left] = rest[right] = False
        at = np.concatenate([left, np.flatnonzero(rest)])
        order = np.argsort(at)
        frame = pd.concat([combined[list(values)], frame[rest]], ignore_index=True).iloc[order].reset_index(drop=True)
        runs, rows = runs[at][order], rows[at][order]
    reduced = pa.Table.from_pandas(frame, schema=table.select(values).schema, preserve_index=False)
    out = table.select(keys).take(pa.array(rows))
    for value in values:
        # Keeps whether the column may hold nulls, so that tables of different batches fit together.
        out = out.append_column(reduced.schema.field(value), reduced[value])
    return out


def _reducer(keys: Sequence[str], values: Sequence[str], combine: Combine, is_sorted: bool):
    """Reduces a task's rows; a run that continues in the next batch is carried over to it."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def numbered(table: pa.Table) -> Iterator[pa.RecordBatch]:
            yield from table.append_column("part", pa.array([part] * len(table), pa.int32())).combine_chunks().to_batches()

        carried = None
        for batch in batches:
            table = pa.Table.from_batches([batch]).select([*keys, *values])
            if not len(table):
                continue
            if carried is not None:
                table = pa.concat_tables([carried, table])
            if not is_sorted:
                table = table.sort_by([(key, "ascending") for key in keys])
            table = _combine_runs(table, keys, values, combine)
            yield from numbered(table.slice(0, len(table) - 1))
            carried = table.slice(len(table) - 1)
        if carried is not None:
            yield from numbered(carried)

    return reduce


def reduce_groups(df: DataFrame, keys: Sequence[str], combine: Combine, order: str | None = None) -> DataFrame:
    """``*keys`` and the combined other columns of ``df``, one row per group.

    Every row starts as a partial result of its own.  ``order`` names a column
    that says which of two rows is the earlier; it is not returned.  Without it
    the function must also be commutative.  Null keys form groups; the
    combined columns should hold no nulls, which pandas may turn into floats.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c != order]
    ship_package(df.sparkSession)
    if order is not None:
        df = df.repartitionByRange(*keys, order).sortWithinPartitions(*keys, order)
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in [*keys, *values]) + ", part int"
    partial = df.mapInArrow(_reducer(keys, values, combine, order is not None), schema)
    together = partial.repartition(*keys).sortWithinPartitions(*keys, "part")
    return together.mapInArrow(_reducer(keys, values, combine, True), schema).drop("part")
