"""Windows and groups reduced by functions of the user's own."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from helpers import rows
from pyspark.sql import functions as F

from tidemark import api
from tidemark.operators.candles import combine_candles, max_fall, single_candle
from tidemark.operators.reduce import reduce_groups


def _functions():
    """Made inside a function, so that Spark ships them to tasks by value."""

    def largest(earlier, later):
        return pd.DataFrame({"value": np.maximum(earlier["value"], later["value"])})

    def joined(earlier, later):
        """Not commutative: shows in which order parts were combined."""
        return pd.DataFrame({"value": earlier["value"] + later["value"]})

    return largest, joined


@pytest.mark.parametrize("parts", [1, 7])
def test_reduce_equals_plain_python(spark, parts):
    largest, joined = _functions()
    pick = random.Random(parts)
    data = [(pick.choice([None, 1, 1, 1, 1, 2, 3]), i, pick.randint(-99, 99)) for i in range(3000)]
    df = spark.createDataFrame(pick.sample(data, len(data)), "key int, seq int, value int").repartition(parts)
    expected = {key: [v for k, _, v in data if k == key] for key in (None, 1, 2, 3)}
    assert dict(rows(reduce_groups(df.drop("seq"), ["key"], largest))) == {k: max(v) for k, v in expected.items()}
    texts = df.withColumn("value", F.concat(F.col("value").cast("string"), F.lit(" ")))
    in_order = {k: "".join(f"{x} " for x in v) for k, v in expected.items()}
    assert dict(rows(reduce_groups(texts, ["key"], joined, order="seq"))) == in_order
    assert reduce_groups(df.limit(0), ["key"], joined, order="seq").count() == 0


def test_a_large_group_spreads_over_tasks_and_stays_in_order(spark):
    _, joined = _functions()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(20_000).selectExpr("1 as key", "id as seq", "chr(97 + cast(id % 26 as int)) as value")
        found = reduce_groups(df.repartition(5), ["key"], joined, order="seq").first()["value"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert found == "".join(chr(97 + i % 26) for i in range(20_000))


def test_falls_beyond_64_bits_are_exact(spark):
    values = [4, 12, 8, 15], [2**63 - 1, 0, -(2**63)], [-5], [3, 3]
    df = spark.createDataFrame([(k, i, v) for k, group in enumerate(values) for i, v in enumerate(group)], "key int, seq int, value long")
    candles = reduce_groups(df.select("key", "seq", *single_candle(F.col("value"))), ["key"], combine_candles, "seq")
    found = rows(candles.withColumn("max_fall", max_fall(F.col("fall_bits"))), ["open", "high", "low", "close", "max_fall"])
    assert sorted(found) == sorted([(4, 15, 4, 15, 4), (2**63 - 1, 2**63 - 1, -(2**63), -(2**63), 2**64 - 1), (-5, -5, -5, -5, 0), (3, 3, 3, 3, 0)])


@pytest.mark.parametrize("rule", [None, api.bounded(3_000), api.punctuated(["a"])])
def test_windows_take_any_aggregate(spark, rule):
    df = spark.createDataFrame([(1, 10_000, "a", 5), (2, 12_000, "a", 9), (3, 23_000, "a", 1)], "seq long, event_ms long, key string, v long")
    largest = api.tumbling_sum(df, 10_000, rule, F.col("v"), reduce=F.max)
    assert rows(largest, ["total"])[-1 if rule else 1] == (9,)
    spread = api.tumbling_sum(df, 10_000, rule, F.col("v"), reduce=lambda v: F.max(v) - F.min(v))
    assert (4,) in rows(spread, ["total"])


def test_a_group_of_several_batches_with_a_column_that_is_never_null(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "10")
    try:
        df = spark.range(100).selectExpr("id div 50 as key", "id as seq", "id as value")
        candles = reduce_groups(df.select("key", "seq", *single_candle(F.col("value"))), ["key"], combine_candles, "seq")
        assert rows(candles, ["key", "open", "close"]) == [(0, 0, 49), (1, 50, 99)]
    finally:
        spark.conf.set(key, before)
