"""Readers and writers: input tables, result folders, text files and counters."""

from tidemark.sources.counter import counter_range, counter_stream
from tidemark.sources.results import read_results, write_results
from tidemark.sources.tables import read_table

__all__ = [
    "counter_range",
    "counter_stream",
    "read_results",
    "read_table",
    "write_results",
]
