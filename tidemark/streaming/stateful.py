"""Keyed running state on streams with ``applyInPandasWithState``.

Each operator keeps a small state per key (a running total, a half-finished
group, a sink task's buffer) in Spark's state store, so it survives
micro-batch boundaries and restarts from the checkpoint.  Rows of a key in one
micro-batch arrive as pandas chunks; they are put in arrival order and handled
with vectorised numpy, then the state is updated once.  Output uses append
mode: every output row is produced once and the file sink commits it once.

Input must arrive in order per key across micro-batches (``order`` grows), as
a keyed stream does.  A key's rows of one micro-batch are processed by one
task, so the micro-batch size (``maxFilesPerTrigger``) bounds the work that a
hot key puts on a single task.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.session import ship_package

INT64_MAX = np.iinfo(np.int64).max

# PySpark's state serializer concatenates empty frames, which pandas warns about
# once per group; the workers import this module, so the filter applies there.
warnings.filterwarnings(
    "ignore",
    message="The behavior of DataFrame concatenation with empty or all-NA entries",
    category=FutureWarning,
)


def _ordered(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(chunks)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def _checked_cumsum(values: np.ndarray, start: int) -> np.ndarray:
    """Running sum from ``start``; a 64-bit overflow raises instead of wrapping."""
    exact = np.cumsum(values.astype(object)) + start if len(values) else np.array([], dtype=object)
    if len(exact) and (max(exact) > INT64_MAX or min(exact) < -INT64_MAX - 1):
        raise OverflowError("running total exceeds 64 bits")
    return exact.astype(np.int64)


def live_running_sum(df: DataFrame, key: str = "key", value: str = "value", order: str = "seq") -> DataFrame:
    """Every row with ``running_total``: its key's sum of non-null values so far."""
    ship_package(df.sparkSession)

    def step(k, chunks, state) -> Iterator[pd.DataFrame]:
        total = state.get[0] if state.exists else 0
        pdf = _ordered(chunks, [order])
        vals = pdf[value].fillna(0).astype("int64").to_numpy()
        running = _checked_cumsum(vals, int(total))
        state.update((int(running[-1]) if len(running) else int(total),))
        yield pd.DataFrame(
            {order: pdf[order], key: pdf[key], value: pdf[value].astype("Int64"), "running_total": running}
        )

    schema = f"{order} bigint, {key} bigint, {value} bigint, running_total bigint"
    return df.groupBy(key).applyInPandasWithState(
        step, schema, "total bigint", "append", GroupStateTimeout.NoTimeout
    )


def _trunc_div(total: np.ndarray, size: int) -> np.ndarray:
    """Integer division truncating toward zero, as Java's ``/`` on longs."""
    q = np.abs(total) // size
    return np.where(total < 0, -q, q)


def live_count_window_avg(
    df: DataFrame, key: str = "key", value: str = "value", order: str = "seq", size: int = 2
) -> DataFrame:
    """After every ``size`` non-null values of a key: ``key, group_no, avg``.

    State is ``(count, sum)`` of the open group and the next group number, so a
    group split by a micro-batch boundary or a restart still yields one row.
    """
    ship_package(df.sparkSession)

    def step(k, chunks, state) -> Iterator[pd.DataFrame]:
        n0, s0, g0 = state.get if state.exists else (0, 0, 0)
        pdf = _ordered(chunks, [order])
        vals = pdf[value].dropna().astype("int64").to_numpy()
        pos = n0 + np.arange(len(vals))
        group = pos // size
        totals = pd.Series(vals.astype(object)).groupby(group).sum() if len(vals) else pd.Series(dtype=object)
        counts = pd.Series(group).value_counts().sort_index() if len(vals) else pd.Series(dtype=np.int64)
        if len(vals):
            totals.loc[0] = totals.get(0, 0) + s0
            counts.loc[0] = counts.get(0, 0) + n0
        full = [g for g in counts.index if counts[g] == size]
        out = pd.DataFrame(
            {
                "key": np.full(len(full), k[0], dtype=np.int64),
                "group_no": np.array([g0 + g for g in full], dtype=np.int64),
                "avg": _trunc_div(np.array([int(totals[g]) for g in full], dtype=np.int64), size),
            }
        )
        if len(vals):
            last = int(group[-1])
            open_n = int(counts[last]) if counts[last] < size else 0
            open_s = int(totals[last]) if open_n else 0
            next_g = g0 + last + (0 if open_n else 1)
            state.update((open_n, open_s, int(next_g)))
        yield out

    return df.groupBy(key).applyInPandasWithState(
        step,
        "key bigint, group_no bigint, avg bigint",
        "count bigint, sum bigint, next_group bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def live_buffered_batches(
    df: DataFrame, threshold: int, shard: str = "shard", order: str = "seq"
) -> DataFrame:
    """A buffering sink per ``shard``: release full groups of ``threshold`` rows.

    The unreleased rows are the state; after a restart they are restored and
    released with the next rows of their shard.  Every full group is drained,
    so a restored buffer that is already full is released too.
    Output: ``seq, shard, key, value, batch_no``.
    """
    ship_package(df.sparkSession)

    def step(k, chunks, state) -> Iterator[pd.DataFrame]:
        if state.exists:
            seqs, keys, values, next_batch = state.get
            held = pd.DataFrame({"seq": list(seqs), "key": list(keys), "value": list(values)})
        else:
            held, next_batch = pd.DataFrame({"seq": [], "key": [], "value": []}), 0
        new = _ordered(chunks, [order])[[order, "key", "value"]].rename(columns={order: "seq"})
        rows = pd.concat([held, new], ignore_index=True) if len(held) else new.reset_index(drop=True)
        full = len(rows) - len(rows) % threshold
        out = rows.iloc[:full]
        rest = rows.iloc[full:]
        state.update(
            (
                [int(s) for s in rest["seq"]],
                [None if pd.isna(x) else str(x) for x in rest["key"]],
                [None if pd.isna(x) else int(x) for x in rest["value"]],
                int(next_batch + full // threshold),
            )
        )
        yield pd.DataFrame(
            {
                "seq": out["seq"].astype("int64"),
                "shard": np.full(len(out), k[0], dtype=np.int32),
                "key": out["key"].astype(object),
                "value": out["value"].astype("Int32"),
                "batch_no": (next_batch + np.arange(full) // threshold).astype(np.int64),
            }
        )

    return df.groupBy(shard).applyInPandasWithState(
        step,
        "seq bigint, shard int, key string, value int, batch_no bigint",
        "seqs array<bigint>, keys array<string>, vals array<int>, next_batch bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def live_running_word_count(tokens: DataFrame, line_id: str = "line_id", pos: str = "pos") -> DataFrame:
    """Every token occurrence with its word's count so far: ``line_id, pos, word, count``."""
    ship_package(tokens.sparkSession)

    def step(k, chunks, state) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        pdf = _ordered(chunks, [line_id, pos])
        counts = seen + np.arange(1, len(pdf) + 1, dtype=np.int64)
        state.update((int(counts[-1]) if len(counts) else int(seen),))
        yield pd.DataFrame(
            {line_id: pdf[line_id].astype("int64"), pos: pdf[pos].astype("int32"), "word": pdf["word"], "count": counts}
        )

    return tokens.groupBy("word").applyInPandasWithState(
        step,
        f"{line_id} bigint, {pos} int, word string, count bigint",
        "count bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )
