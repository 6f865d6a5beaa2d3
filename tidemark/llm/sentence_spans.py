"""Removal of passages that already stand in an earlier document.

Texts are cut into sentences.  From every sentence the shortest run of following
ones with ``min_words`` words is hashed, and likewise the shortest run of
preceding ones, so that a repeated passage is covered to its last sentence.  Each
run that stands in a document with a smaller id, or earlier in the same text, is
removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import UNSPACED_WORD, batch, count_words, map_batches, utf8
from tidemark.session import scratch_dir

# A sentence ends at a full stop, question or exclamation mark before white space, or at a line feed.
SENTENCE_END = re.compile(rb"[.!?]+\s+|\n\s*|(?:\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)\s*")
# An odd number, so that its powers can be divided out again.
BASE = 0x9E3779B97F4A7C15
LAST_ID = (1 << 63) - 1


def sentence_runs(data: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every run to compare, in text order."""
    cuts = [m.end() for m in SENTENCE_END.finditer(data)]
    if not cuts or cuts[-1] != len(data):
        cuts.append(len(data))
    starts = [0, *cuts[:-1]]
    digest = xxhash.xxh3_64_intdigest
    pieces = [data[a:b].split() for a, b in zip(starts, cuts, strict=True)]
    length = len if data.isascii() or not UNSPACED_WORD.search(data) else count_words
    upto = np.r_[0, np.cumsum([length(p) for p in pieces])]
    if upto[-1] < min_words:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    n = len(pieces)
    hashes = np.array([digest(b" ".join(p)) for p in pieces], dtype=np.uint64)
    power = np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, dtype=np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(BASE, -1, 2**64), dtype=np.uint64)])
    total = np.r_[np.uint64(0), np.cumsum(hashes * power[:-1])]
    # Shortest run from each start, and shortest run to each end.
    first = np.arange(n)
    end = np.searchsorted(upto, upto[:-1] + min_words)
    forward = end <= n
    stop = np.arange(1, n + 1)
    begin = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
    backward = begin >= 0
    runs = np.unique(
        np.r_[first[forward] * (n + 1) + end[forward], begin[backward] * (n + 1) + stop[backward]]
    )
    i, j = runs // (n + 1), runs % (n + 1)
    value = (total[j] - total[i]) * inverse[i]
    return value.view(np.int64), np.array(starts)[i], np.array(cuts)[j - 1]


def _runs(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [(c, None) for c in ("hash", "id", "key", "first", "end", "again")]

    def flush(parts):
        return batch(schema, *(pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)))

    for part in batches:
        held, size = [], 0
        for owner, key, data in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2), strict=True):
            value, first, end = sentence_runs(data.as_py(), min_words)
            if not len(value):
                continue
            again = np.ones(len(value), dtype=bool)
            again[np.unique(value, return_index=True)[1]] = False
            held.append((value, np.full(len(value), owner), np.full(len(value), key), first, end, again))
            size += len(value)
            if size > 200_000:
                yield flush(held)
                held, size = [], 0
        if held:
            yield flush(held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("id", None), ("text", pa.binary()), ("removed_bytes", pa.int64())]
    for part in batches:
        texts, removed = [], []
        for data, spans in zip(part.column(1), part.column(2).to_pylist(), strict=True):
            text = data.as_py()
            if text is None or not spans:
                texts.append(text)
                removed.append(0)
                continue
            kept, at = [], 0
            for span in sorted(spans, key=lambda s: s["first"]):
                if span["first"] > at:
                    kept.append(text[at : span["first"]])
                at = max(at, span["end"])
            texts.append(b"".join([*kept, text[at:]]))
            removed.append(len(text) - len(texts[-1]))
        yield batch(schema, part.column(0), texts, removed)


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 25
) -> DataFrame:
    """Every document without the sentences that repeat an earlier passage.

    Returns one row per input row: ``id, text, removed_bytes``.  The first copy
    of a passage is the one in the document with the smallest id (null counts as
    the largest; ids must be whole numbers), and in it the first in the text.
    Rows with equal ids don't count as each other's copies.  Passages under
    ``min_words`` words, and null or empty texts, are left as they are; a text
    that is all repeats becomes empty.
    """
    spark = documents.sparkSession
    key = F.xxhash64(id_column, text_column).alias("key")
    rows = documents.select(F.coalesce(documents[id_column].cast("long"), F.lit(LAST_ID)).alias("id"), key, utf8(text_column))
    path = scratch_dir(spark, "sentence-runs")
    map_batches(
        rows, partial(_runs, min_words), "hash long, id long, key long, first long, end long, again boolean"
    ).write.parquet(path)
    runs = spark.read.parquet(path)
    repeated = (
        runs.groupBy("hash").agg(F.min("id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    spans = (
        runs.join(repeated, "hash")
        .where("again or id > owner")
        .groupBy("key")
        .agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    )
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].cast("binary").alias("data"), key)
    return map_batches(
        texts.join(spans, "key", "left").select("id", "data", "spans"),
        _cut,
        f"id {documents.schema[id_column].dataType.simpleString()}, text binary, removed_bytes long",
    ).withColumn("text", F.col("text").cast("string"))
