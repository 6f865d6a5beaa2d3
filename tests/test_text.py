"""Word counts against Python brute force (full Unicode lower-casing)."""

from __future__ import annotations

from collections import Counter

from helpers import rows
from test_functions import java_split

from tidemark.operators import sketches, text
from tidemark.plans import text as text_jobs

WORDS = ["alpha beta gamma", "delta epsilon alpha", "zeta beta"]


def test_reference_word_count(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(WORDS)], "line_id long, value string")
    for normalize in (True, False):
        tokens = text.tokenize(df, normalize=normalize)
        assert rows(text.word_counts(tokens)) == sorted(
            [("alpha", 2), ("beta", 2), ("delta", 1), ("epsilon", 1), ("gamma", 1), ("zeta", 1)]
        )
    running = text.running_word_counts(text.tokenize(df))
    assert [r["count"] for r in running.orderBy("line_id", "pos").collect()] == [1, 1, 1, 1, 1, 2, 1, 2]


def _table(spark, data_root, sf):
    return [
        (r["line_id"], r["file_name"], r["value"])
        for r in spark.read.parquet(f"{data_root}/{sf}/text_lines.parquet").collect()
    ]


def test_word_counts_match_python(spark, data_root):
    root = f"{data_root}/odd"
    lines = sorted(_table(spark, data_root, "odd"))
    norm = [(i, f, [t for t in v.lower().split(" ") if t]) for i, f, v in lines]
    raw = [(i, f, java_split(v)) for i, f, v in lines]
    expect = Counter(t for _, _, ts in norm for t in ts)
    assert dict(rows(text_jobs.word_count(spark, root))) == dict(expect)
    assert dict(rows(text_jobs.word_count_raw(spark, root))) == dict(Counter(t for _, _, ts in raw for t in ts))
    by_file = Counter((f, t) for _, f, ts in norm for t in ts)
    got = {(f, w): c for f, w, c in rows(text_jobs.word_count_by_file(spark, root))}
    assert got == dict(by_file)
    seen = Counter()
    want = {}
    for i, _, ts in norm:
        for p, t in enumerate(ts, start=1):
            seen[t] += 1
            want[(i, p)] = (t, seen[t])
    got_running = {(i, p): (w, c) for i, p, w, c in rows(text_jobs.running_word_count(spark, root))}
    assert got_running == want


def test_document_word_count_matches_python(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    expect = Counter(
        t for d in docs if d["text"] is not None for line in d["text"].split("\n") for t in line.lower().split(" ") if t
    )
    assert dict(rows(text_jobs.document_word_count(spark, root))) == dict(expect)


def test_sketches_within_bounds(spark, data_root):
    root = f"{data_root}/sf0.01"
    tokens = text_jobs._tokens(spark, root, keep=())
    exact = Counter(r["word"] for r in tokens.collect())
    n = sum(exact.values())
    est = text_jobs.approx_distinct_words(spark, root).first()["distinct_words"]
    assert abs(est - len(exact)) <= 0.02 * len(exact)
    found = dict(rows(text_jobs.approx_frequent_words(spark, root)))
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in found
        if count < 0.0005 * n:
            assert word not in found
    for word, count in found.items():
        assert abs(count - exact[word]) <= 0.0001 * n


def test_frequent_items_on_skewed_input(spark):
    # One item holds a third of the rows; a long tail of items holds the rest.
    values = ["hot"] * 3000 + [f"w{i % 2500}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(7)
    found = dict(rows(sketches.frequent_items(df, "word", 0.001, 0.0005)))
    exact = Counter(values)
    assert found["hot"] == 3000
    assert all(exact[w] >= 0.0005 * len(values) for w in found)
