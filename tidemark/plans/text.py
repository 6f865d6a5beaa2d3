"""Word-count jobs over text lines and documents.

Lines come from ``text_lines`` (one line per row, ``line_id`` is the arrival
order) or from ``documents`` split at line feeds.  The normalising tokeniser
lower-cases with the full Unicode mapping and drops empty tokens; the raw one
keeps case and Java split semantics (see ``tidemark.functions.text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sketches, text
from tidemark.session import results_dir
from tidemark.sources.results import read_results, write_results
from tidemark.sources.tables import read_table
from tidemark.sources.text import read_text

# Frequent words: every word with at least 0.1 % of all tokens is reported;
# candidates are kept down to 0.05 %, below which no word may be reported.
FREQUENT_SHARE = 0.001
CANDIDATE_SHARE = 0.0005


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def _tokens(spark: SparkSession, root: str, normalize: bool = True, keep=("line_id",)) -> DataFrame:
    return text.tokenize(_lines(spark, root), "value", keep, normalize=normalize)


def _delivered(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    path = results_dir(spark, name, root)
    write_results(df, path)
    return read_results(spark, path)


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept, lower-cased token: ``line_id, pos, word``."""
    return _tokens(spark, root)


def tokenize_lines_raw(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw token, case and empty tokens kept: ``line_id, pos, word``."""
    return _tokens(spark, root, normalize=False)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word totals over all lines, written to a result folder (reruns overwrite)."""
    return _delivered(spark, root, "word_count", text.word_counts(_tokens(spark, root, keep=())))


def text_word_count(spark: SparkSession, path: str, results: str) -> DataFrame:
    """Word totals of the plain text files at ``path``, of any size, written to ``results``."""
    write_results(text.word_counts(text.tokenize(read_text(spark, path), "value", keep=())), results)
    return read_results(spark, results)


def word_count_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw-token totals over all lines, written to a result folder."""
    counts = text.word_counts(_tokens(spark, root, normalize=False, keep=()))
    return _delivered(spark, root, "word_count_raw", counts)


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Word totals per input file."""
    return text.word_counts(_tokens(spark, root, keep=("file_name",)), by=["file_name"])


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence with its word's count so far in arrival order."""
    return text.running_word_counts(_tokens(spark, root)).select("line_id", "pos", "word", "count")


def running_word_count_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every raw token occurrence with its running count in arrival order."""
    tokens = _tokens(spark, root, normalize=False)
    return text.running_word_counts(tokens).select("line_id", "pos", "word", "count")


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word totals over the lines of a corpus of multi-line documents."""
    lines = text.document_lines(read_table(spark, root, "documents"))
    return text.word_counts(text.tokenize(lines, "line", keep=()))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct normalised words, from a fixed-size sketch."""
    estimate = sketches.approx_distinct(_tokens(spark, root, keep=()), "word")
    return estimate.select(F.col("distinct").cast("bigint").alias("distinct_words"))


def approx_frequent_words(spark: SparkSession, root: str) -> DataFrame:
    """Frequent normalised words with their counts, without a counter per word."""
    found = sketches.frequent_items(
        _tokens(spark, root, keep=()), "word", FREQUENT_SHARE, CANDIDATE_SHARE
    )
    return found.select("word", "est_count")


# Reference SQL.  DuckDB's lower() differs from the full Unicode mapping on
# the dotted capital I and on final sigma, so the normalising queries get no
# SQL here; tests check them against Python's str.lower instead.

_RAW_TOKENS = """
WITH toks AS (
    SELECT line_id, file_name,
           CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS words
    FROM text_lines
),
raw AS (
    SELECT line_id, file_name, generate_subscripts(words, 1) AS pos, unnest(words) AS word
    FROM toks
)
"""

TOKENIZE_LINES_RAW_SQL = _RAW_TOKENS + """
SELECT line_id, pos::INTEGER AS pos, word FROM raw
"""

WORD_COUNT_RAW_SQL = _RAW_TOKENS + """
SELECT word, count(*) AS count FROM raw GROUP BY word
"""

RUNNING_WORD_COUNT_RAW_SQL = _RAW_TOKENS + """
SELECT line_id, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM raw
"""
