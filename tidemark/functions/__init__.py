"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and run on the JVM.
"""

from tidemark.functions.events import EventLine, parse_event_line
from tidemark.functions.text import normalized_tokens, raw_tokens, split_lines
from tidemark.functions.time import (
    epoch_ms,
    hour_start,
    utc_date,
    window_start_ms,
)

__all__ = [
    "EventLine",
    "epoch_ms",
    "hour_start",
    "normalized_tokens",
    "parse_event_line",
    "raw_tokens",
    "split_lines",
    "utc_date",
    "window_start_ms",
]
