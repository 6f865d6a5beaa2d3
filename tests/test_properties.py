"""Generated lines: the parser and the tokenisers equal plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from test_functions import java_split

from tidemark.functions import normalized_tokens, parse_event_line, raw_tokens

PIECES = st.sampled_from(["a", "A", "b", " ", "  ", "\t", "\r", "-", "1", "12", "0", "x", "Σ", "İ", "ß", ".", ","])
LINES = st.lists(PIECES, max_size=8).map("".join)
EVENT_LINES = st.one_of(
    LINES,
    st.tuples(st.integers(-10**19, 10**19), LINES).map(lambda t: f"{t[0]}{t[1]}"),
    st.tuples(st.integers(-10**6, 10**13), LINES).map(lambda t: f"{t[0]} {t[1]}"),
)
MAX_MS = (2**63 - 1) // 1000


def parse_reference(line: str):
    """(event_ms, key) of a valid line, else None."""
    fields = line.split(" ")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2 or not re.fullmatch(r"-?[0-9]+", fields[0]):
        return None
    ms = int(fields[0])
    if not -MAX_MS <= ms <= MAX_MS:
        return None
    return ms, fields[1]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(EVENT_LINES, min_size=1, max_size=30))
def test_parser_matches_reference(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    p = parse_event_line(F.col("value"))
    got = {r["i"]: (r["ms"], r["k"]) if r["v"] else None
           for r in df.select("i", p.valid.alias("v"), p.event_ms.alias("ms"), p.key.alias("k")).collect()}
    assert got == {i: parse_reference(v) for i, v in enumerate(lines)}


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINES, min_size=1, max_size=30))
def test_tokenizers_match_reference(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    out = df.select("i", normalized_tokens(F.col("value")).alias("n"), raw_tokens(F.col("value")).alias("r"))
    for r in out.collect():
        line = lines[r["i"]]
        assert r["n"] == [t for t in line.lower().split(" ") if t]
        assert r["r"] == java_split(line)
