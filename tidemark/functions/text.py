"""Tokenisers for word counts.

Two tokenisers exist, matching the two flavours of the word-count jobs:

* ``normalized_tokens`` lower-cases the line with the locale-independent full
  Unicode mapping (Spark's ``lower``: final sigma by context, dotted capital I
  to ``i`` plus a combining dot), splits at every single space U+0020 and drops
  empty tokens.  Tabs, carriage returns and punctuation stay inside tokens.
* ``raw_tokens`` keeps case and follows Java's ``String.split(" ")``: trailing
  empty tokens are removed, an empty line gives one empty token, a line of only
  spaces gives none, and leading or inner empty tokens stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def normalized_tokens(line: Column) -> Column:
    """Lower-cased, non-empty tokens of ``line`` as ``array<string>``; null stays null."""
    return F.filter(F.split(F.lower(line), SPACE, -1), lambda token: token != "")


def raw_tokens(line: Column) -> Column:
    """Case-keeping tokens of ``line`` with Java split semantics, as ``array<string>``."""
    # Spark's rtrim removes U+0020 only, which is exactly the separator here.
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPACE, -1))
    )


def split_lines(text: Column) -> Column:
    """Split a multi-line text at line feeds; a carriage return stays in its line."""
    return F.split(text, "\n", -1)
