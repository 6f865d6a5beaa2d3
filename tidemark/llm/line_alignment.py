"""Removal of lines that later documents share with earlier ones, by alignment.

Each document is first paired through the rarest line that it shares, which tells
best what it was copied from, and a patience diff aligns the two sequences of
lines.  Lines that still stand, such as a common footer, pair the document with
the first holder of each.  Common blocks that stand in another order are found
too, so after these two steps no shared line is left, however many documents
hold it and however often.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hot_keys import join_split
from tidemark.llm.texts import batch, count_words, map_batches, utf8
from tidemark.operators.materialize import materialize
from tidemark.session import scratch_dir

LAST_ID = (1 << 63) - 1


def line_hashes(data: bytes, min_words: int) -> np.ndarray:
    """A hash per line: 0 for a blank one, odd if the line has ``min_words`` words, else even."""
    digest = xxhash.xxh3_64_intdigest
    out = []
    for line in data.split(b"\n"):
        line = line.strip()
        if not line:
            out.append(0)
        else:
            long = len(line.split(None, min_words)) >= min_words or (
                not line.isascii() and count_words(line.split()) >= min_words
            )
            out.append(digest(line) | 1 if long else digest(line) & ~1 or 2)
    return np.array(out, dtype=np.uint64).view(np.int64)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, given by rising first place, whose second rises too."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        if at:
            before[i] = ends[at - 1]
        tails[at : at + 1], ends[at : at + 1] = [b], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def _once(lines: Sequence[int], lo: int, hi: int) -> dict[int, int]:
    """Place of each line that stands once in ``lines[lo:hi]``."""
    counts = Counter(lines[lo:hi])
    return {line: i for i, line in enumerate(lines[lo:hi], lo) if counts[line] == 1}


def patience_align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Aligned places of equal lines in ``a`` and ``b``, rising in both.

    Equal lines at both ends are aligned first; between them, lines that stand
    once on either side anchor the alignment, and the gaps are aligned likewise.
    """
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        alo, ahi, blo, bhi = todo.pop()
        while alo < ahi and blo < bhi and a[alo] == b[blo]:
            out.append((alo, blo))
            alo, blo = alo + 1, blo + 1
        while alo < ahi and blo < bhi and a[ahi - 1] == b[bhi - 1]:
            ahi, bhi = ahi - 1, bhi - 1
            out.append((ahi, bhi))
        if alo == ahi or blo == bhi:
            continue
        other = _once(b, blo, bhi)
        anchors = _longest_rising([(i, other[x]) for x, i in _once(a, alo, ahi).items() if x in other])
        for i, j in anchors:
            todo.append((alo, i, blo, j))
            out.append((i, j))
            alo, blo = i + 1, j + 1
        if anchors:
            todo.append((alo, ahi, blo, bhi))
    return sorted(out)


def shared_lines(later: Sequence[int], earlier: Sequence[int]) -> list[int]:
    """Places in ``later`` of common blocks that hold at least one long line.

    Blocks are aligned in order first; long lines left over seed blocks that moved.
    """
    drop, block, before = set(), [], (-2, -2)
    for pair in [*patience_align(later, earlier), (-9, -9)]:
        if pair != (before[0] + 1, before[1] + 1):
            if any(later[i] & 1 for i in block):
                drop.update(block)
            block = []
        block.append(pair[0])
        before = pair
    first = {line: j for j, line in reversed(list(enumerate(earlier))) if line & 1}
    for seed, line in enumerate(later):
        if line not in first or seed in drop:
            continue
        drop.add(seed)
        for step in (-1, 1):
            i, j = seed + step, first[line] + step
            while 0 <= i < len(later) and 0 <= j < len(earlier) and i not in drop and later[i] == earlier[j]:
                drop.add(i)
                i, j = i + step, j + step
    return sorted(drop)


def _hash_lines(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("id", None), ("key", None), ("lines", pa.list_(pa.int64()))]
    for part in batches:
        yield batch(schema, part.column(0), part.column(1), [line_hashes(x.as_py(), min_words) for x in part.column(2)])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("key", None), ("dropped", pa.list_(pa.int32()))]
    for part in batches:
        yield batch(
            schema,
            part.column(0),
            [shared_lines(a.as_py(), b.as_py()) for a, b in zip(part.column(1), part.column(2), strict=True)],
        )


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("key", None), ("keep", pa.list_(pa.bool_()))]
    for part in batches:
        masks = []
        for places in part.column(1).to_pylist():
            gone = np.unique(np.concatenate([np.array(p, dtype=np.int64) for p in places]))
            mask = np.ones(int(gone[-1]) + 1, dtype=bool)
            mask[gone] = False
            masks.append(mask)
        yield batch(schema, part.column(0), masks)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder, and read from there."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _aligned_places(hashed: DataFrame) -> DataFrame:
    """``key, dropped``: places of lines that align with an earlier document's."""
    places = hashed.select("id", "key", F.posexplode("lines").alias("place", "line")).where("line & 1 = 1")
    # Of rows with equal ids, any one that holds the line serves as the earlier document.
    first = _stored(
        places.groupBy("line")
        .agg(F.min("id").alias("first_id"), F.min_by("key", "id").alias("owner"), F.count("*").alias("n"))
        .where("n > 1"),
        "line-holders",
    )
    shared = _stored(
        join_split(places, first, first.select("line", "n"), "line", spread="key")
        .where("id > first_id")
        .select("key", "place", "owner", "n"),
        "shared-lines",
    )

    def align(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        earlier = hashed.select(F.col("key").alias("owner"), F.col("lines").alias("earlier"))
        partners = pairs.groupBy("owner").agg(F.count("*").alias("n"))
        both = join_split(pairs.join(hashed.select("key", "lines"), "key"), earlier, partners, "owner", spread="key")
        return _stored(map_batches(both.select("key", "lines", "earlier"), _align, "key long, dropped array<int>"), "aligned-lines")

    by_rarest = align(shared.groupBy("key").agg(F.min_by("owner", F.struct("n", "place")).alias("owner")))
    gone = by_rarest.select("key", F.explode("dropped").alias("place"))
    standing = shared.join(gone, ["key", "place"], "left_anti")
    return by_rarest.union(align(standing.select("key", "owner").distinct()))


def remove_shared_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 8
) -> DataFrame:
    """All rows and columns, with lines gone that align with an earlier document's.

    A common block of lines is removed if one of them has ``min_words`` words;
    shorter lines alone are too common to tell.  So every line of that length goes
    if an earlier document holds it anywhere.  Lines are compared without white
    space at their ends.  Documents are ordered by id (whole numbers; null counts
    as the largest), and rows with equal ids don't count as each other's copies.
    A row whose text is all copied is dropped; null and blank texts stay.
    """
    key = F.xxhash64(id_column, text_column).alias("key")
    order = F.coalesce(documents[id_column].cast("long"), F.lit(LAST_ID)).alias("id")
    hashed = materialize(
        map_batches(
            documents.select(order, key, utf8(text_column)),
            partial(_hash_lines, min_words),
            "id long, key long, lines array<long>",
        ).dropDuplicates(["key"])
    )
    masks = map_batches(
        _aligned_places(hashed).groupBy("key").agg(F.collect_list("dropped").alias("places")), _masks, "key long, keep array<boolean>"
    )
    rows = documents.select(key, F.col(text_column).alias("text"), F.struct("*").alias("row"))
    left = F.filter(F.split("text", "\n", -1), lambda _, i: F.coalesce(F.get("keep", i), F.lit(True)))
    cleaned = F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return (
        rows.join(masks, "key", "left")
        .withColumn("text", cleaned)
        .where(F.col("keep").isNull() | F.col("text").rlike(r"\S"))
        .select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns])
    )
