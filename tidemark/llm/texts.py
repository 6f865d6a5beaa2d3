"""Byte-level text helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package


def _word_table() -> bytes:
    table = bytearray(b" " * 256)
    for c in range(256):
        if c >= 0x80 or chr(c).isdigit() or "a" <= chr(c) <= "z":
            table[c] = c
        elif "A" <= chr(c) <= "Z":
            table[c] = c + 32
    return bytes(table)


# Maps A-Z to a-z, keeps digits and all non-ASCII bytes, and blanks the rest.
WORD_TABLE = _word_table()


def words(data: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters."""
    return data.translate(WORD_TABLE).split()


# About a word's length in scripts without spaces: two Chinese or Japanese characters,
# or four of Thai, Lao, Burmese or Khmer.
UNSPACED_WORD = re.compile(
    rb"(?:(?:\xe3[\x81-\xbf]|[\xe4-\xe9].|\xef[\xa4-\xab]|\xf0[\xa0-\xb3].).){2}"
    rb"|(?:(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]).){4}",
    re.DOTALL,
)


def count_words(pieces: list[bytes]) -> int:
    """Words in text that was split at white space, estimated by length where a script has no spaces."""
    return sum(1 if p.isascii() else max(1, len(UNSPACED_WORD.findall(p))) for p in pieces)


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(bytearray()))


def type_of(df: DataFrame, column: str) -> str:
    """SQL name of a column's type, for output schemas."""
    return df.schema[column].dataType.simpleString()


def map_batches(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def batch(schema: list[tuple[str, pa.DataType | None]], *columns) -> pa.RecordBatch:
    """A record batch from Python lists or Arrow arrays."""
    arrays = [
        c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, type=t)
        for (_, t), c in zip(schema, columns, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, names=[n for n, _ in schema])
