"""Tokenising and word counts: totals, per-file totals and running counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import normalized_tokens, raw_tokens, split_lines
from tidemark.operators.scan import Running, running_aggregate


def tokenize(
    df: DataFrame, line: str = "value", keep: Sequence[str] = ("line_id",), normalize: bool = True
) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (1-based) and ``word``.

    With ``normalize`` the line is lower-cased and empty tokens are dropped, so
    ``pos`` counts kept tokens; otherwise raw tokens with Java split semantics
    are produced and ``pos`` counts empty tokens too.
    """
    tokens = normalized_tokens(F.col(line)) if normalize else raw_tokens(F.col(line))
    return df.select(*keep, F.posexplode(tokens).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def document_lines(docs: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Split multi-line documents into one row per line (column ``line``)."""
    return docs.select(*keep, F.explode(split_lines(F.col(text))).alias("line"))


def word_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per ``by`` columns and word: ``*by, word, count``.

    A plain grouped count: partial counts are combined map-side, so a frequent
    word costs one partial row per task before the shuffle.
    """
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("count"))


def running_word_counts(
    tokens: DataFrame, line_id: str = "line_id", pos: str = "pos", ranges: int | None = None
) -> DataFrame:
    """For every token occurrence, the word's count so far in ``(line_id, pos)`` order."""
    return running_aggregate(
        tokens,
        ["word"],
        [F.col(line_id), F.col(pos)],
        line_id,
        [Running("count", "count", F.lit(1))],
        ranges=ranges,
    )
