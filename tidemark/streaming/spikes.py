"""Live alerts on values that stand out from their key's last ones.

The last values of every key lie in the query's own state store.  Keys are dealt
into groups, and a group's values are one entry there: Spark calls Python once per
group, which takes far longer than judging the values of a few thousand keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.session import ship_package

# A running query's state depends on this number.
KEY_GROUPS = 1024


def spikes(values: np.ndarray, before: list[int], window: int) -> np.ndarray:
    """Which values are larger in size than the ``window`` values before them together.

    ``before`` holds the last earlier values.  Sums of 64-bit numbers can exceed
    64 bits, so Python's whole numbers are summed.
    """
    sizes = np.abs(np.array(before + values.tolist(), dtype=object))
    total = np.concatenate([[0], np.cumsum(sizes)])
    found = np.zeros(len(sizes), dtype=bool)
    found[window:] = sizes[window:] > total[window:-1] - total[: -window - 1]
    return found[len(before) :]


class SpikeDetector(StatefulProcessor):
    """Emits the spikes of a group of keys and keeps the last ``window`` values of each."""

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        # Pairs of key and value as 64-bit numbers, each key's in order.
        self.recent = handle.getValueState("recent", "pairs binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(rows).sort_values("seq")
        kept = self.recent.get()
        before = np.frombuffer(kept[0] if kept else b"", dtype=np.int64).reshape(-1, 2)
        # Null keys have a group of their own, so any number can stand for them.
        keys = np.append(before[:, 0], arrived["key"].fillna(0).to_numpy(dtype=np.int64))
        values = np.append(before[:, 1], arrived["value"].to_numpy(dtype=np.int64))
        order = np.argsort(keys, kind="stable")
        keys, values, new = keys[order], values[order], order >= len(before)
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        found, last = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            last[max(start, end - self.window) : end] = True
            first = end - int(new[start:end].sum())
            if first < end:
                found[first:end] = spikes(values[first:end], values[start:first].tolist(), self.window)
        yield arrived.iloc[np.sort(order[found]) - len(before)][["seq", "key", "value"]]
        self.recent.update((np.column_stack([keys[last], values[last]]).tobytes(),))

    def close(self) -> None:
        pass


def live_spikes(values: DataFrame, window: int = 10) -> DataFrame:
    """``seq, key, value`` of every value more than ``window`` times the average size of its key's last ones.

    Keys with fewer than ``window`` earlier values have no spikes; null values are
    left out.  ``seq`` must rise from one micro-batch to the next.  One task takes
    the values that a key has in a micro-batch.  Start the query with
    ``tidemark.streaming.jobs.STATE_STORE``.
    """
    ship_package(values.sparkSession)
    group = F.when(F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(KEY_GROUPS))).alias("_group")
    return (
        values.where("value is not null")
        .select("seq", "key", "value", group)
        .groupBy("_group")
        .transformWithStateInPandas(SpikeDetector(window), "seq bigint, key bigint, value bigint", "Append", "None")
    )
