"""Parsing of ``"<epoch millis> <key>"`` event lines.

A line is split at each single space after dropping trailing empty fields.
Field 1 must be an optionally ``-``-signed run of ASCII digits that fits a
64-bit integer: the event time in epoch milliseconds (UTC).  Field 2, possibly
empty, is the key with case and bytes kept; later fields are ignored.  Lines
failing this are invalid.  So ``"10000 a extra"`` gives key ``a``,
``"10000  a"`` gives the empty key, ``"10000 a "`` gives ``a``, while
``"\\t10000 a"``, ``" 10000 a"``, ``"12x a"``, ``"1.5 a"``, ``"10000"`` and
``""`` are invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FIELD = r"^-?[0-9]+\z"


@dataclass(frozen=True)
class EventLine:
    """The parsed parts of one event line, as columns."""

    valid: Column
    event_ms: Column
    key: Column


def parse_event_line(value: Column) -> EventLine:
    """Parse a raw event line into validity, event milliseconds and key.

    ``event_ms`` and ``key`` are null when the line is invalid.  Every 64-bit
    time is valid, also one beyond the range of timestamps.
    """
    head = F.substring_index(value, " ", 1)
    rest = value.substr(F.length(head) + 2, F.length(value) + 1)
    ms = head.try_cast("bigint")
    valid = (
        value.isNotNull()
        & (F.instr(value, " ") > 0)
        & head.rlike(TIME_FIELD)
        & ms.isNotNull()
        & (F.rtrim(rest) != "")
    )
    return EventLine(
        valid=F.coalesce(valid, F.lit(False)),
        event_ms=F.when(valid, ms),
        key=F.when(valid, F.substring_index(rest, " ", 1)),
    )
