"""Candles: the course of a series within a window, as one row that can be combined."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def single_candle(value: Column) -> list[Column]:
    """The candle of one value."""
    same = [value.alias(name) for name in ("open", "high", "low", "close")]
    return [*same, F.lit(0).cast("bigint").alias("fall_bits")]


def combine_candles(earlier: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
    """The candle of two neighbouring stretches.

    A fall can exceed signed 64 bits, but not unsigned ones, so ``fall_bits`` is
    an unsigned number kept in a signed column.
    """
    high, low = earlier["high"].to_numpy(), later["low"].to_numpy()
    across = np.where(high > low, high.view(np.uint64) - low.view(np.uint64), np.uint64(0))
    falls = [side["fall_bits"].to_numpy().view(np.uint64) for side in (earlier, later)]
    return pd.DataFrame(
        {
            "open": earlier["open"],
            "high": np.maximum(high, later["high"]),
            "low": np.minimum(earlier["low"], low),
            "close": later["close"],
            "fall_bits": np.maximum(np.maximum(*falls), across).view(np.int64),
        }
    )


def max_fall(fall_bits: Column) -> Column:
    """The largest fall as a decimal."""
    number = fall_bits.cast("decimal(21,0)")
    return F.when(fall_bits < 0, number + F.lit(Decimal(2**64))).otherwise(number).cast("decimal(20,0)")
