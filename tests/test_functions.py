"""Column expressions: event-line parsing and the two tokenisers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions import normalized_tokens, parse_event_line, raw_tokens, window_start_ms


def test_parse_event_line_cases(spark):
    cases = [
        ("10000 a", 10000, "a"),
        ("10000 a extra", 10000, "a"),
        ("10000  a", 10000, ""),
        ("10000 a ", 10000, "a"),
        ("-5000 b", -5000, "b"),
        ("0001 k", 1, "k"),
        ("10000 \tx", 10000, "\tx"),
        ("10000 Ünï", 10000, "Ünï"),
        ("\t10000 a", None, None),
        (" 10000 a", None, None),
        ("12x a", None, None),
        ("1.5 a", None, None),
        ("10000", None, None),
        ("10000 ", None, None),
        ("10000   ", None, None),
        ("", None, None),
        ("- a", None, None),
        ("99999999999999999999 a", None, None),
        ("123\n a", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "value string")
    parsed = parse_event_line(F.col("value"))
    got = df.select("value", parsed.valid.alias("v"), parsed.event_ms.alias("ms"), parsed.key.alias("k"))
    by_value = {r["value"]: (r["v"], r["ms"], r["k"]) for r in got.collect()}
    for value, ms, key in cases:
        assert by_value[value] == (ms is not None, ms, key), value


def test_normalized_tokens(spark):
    lines = ["", " ", " a", "A  b ", "a\tb", "Hello, World.\r", "ΟΔΟΣ İz"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r["value"]: r["t"] for r in df.select("value", normalized_tokens(F.col("value")).alias("t")).collect()}
    for line in lines:
        assert got[line] == [t for t in line.lower().split(" ") if t != ""], line


def java_split(line: str) -> list[str]:
    """What Java's String.split(" ") returns for the line."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_raw_tokens(spark):
    lines = ["", " ", "   ", " a", "A  b ", "a\tb", "x", "a  ", "  a  b"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r["value"]: r["t"] for r in df.select("value", raw_tokens(F.col("value")).alias("t")).collect()}
    for line in lines:
        assert got[line] == java_split(line), line
    assert got[" a"] == ["", "a"]
    assert got["A  b "] == ["A", "", "b"]


def test_window_start_negative(spark):
    df = spark.createDataFrame([(-1,), (-10000,), (0,), (19999,), (-10001,)], "ms long")
    got = [r[0] for r in df.select(window_start_ms(F.col("ms"), 10000)).collect()]
    assert got == [-10000, -10000, 0, 10000, -20000]
