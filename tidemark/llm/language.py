"""Language identification: known words first, then ever shorter character n-grams.

The model holds, per language, the log frequency of its words and of the
character n-grams in them.  A text is scored by its words.  A word the model
doesn't know is scored by its longest n-grams; where none of them is known
either, by the next shorter ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import batch, map_batches, type_of
from tidemark.operators.materialize import materialize

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def _grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its ends marked; n-grams are told from words by a leading blank."""
    marked = f"<{word}>"
    return [" " + marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, counts: dict[str, dict[str, int]], totals: dict[tuple[str, int], int], longest: int):
        """``counts``: per term, its count by language; ``totals``: by language and length (0: words)."""
        self.languages = sorted({language for language, _ in totals})
        self.longest = longest
        self.place = {term: i for i, term in enumerate(counts)}
        at = {language: i for i, language in enumerate(self.languages)}
        self.logs = np.empty((len(counts), len(at)), dtype=np.float32)
        rest = defaultdict(lambda: np.zeros(len(at)))
        for (language, size), total in totals.items():
            rest[size][at[language]] = total
        for term, i in self.place.items():
            row = np.full(len(at), 0.5)
            for language, n in counts[term].items():
                row[at[language]] += n
            self.logs[i] = np.log(row) - np.log(rest[len(term) - 1 if term[0] == " " else 0] + 1.0)
        self.memo: dict[str, tuple[int, ...]] = {}

    def unseen(self, word: str) -> tuple[int, ...]:
        """Places of the longest known n-grams of a word that is not in the model."""
        if (known := self.memo.get(word)) is not None:
            return known
        found: tuple[int, ...] = ()
        for n in range(min(self.longest, len(word) + 2), 0, -1):
            if found := tuple([self.place[g] for g in _grams(word, n) if g in self.place]):
                break
        if len(self.memo) > 200_000:
            self.memo.clear()
        self.memo[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and how sure that is (0 to 1)."""
        found = WORD.findall(text.lower()) if text else []
        if not found or not self.languages:
            return UNKNOWN, 0.0
        places = [*map(self.place.get, found)]
        score = self.logs[[p for p in places if p is not None]].sum(axis=0, dtype=np.float64)
        if grams := [g for w, p in zip(found, places, strict=True) if p is None and (g := self.unseen(w))]:
            # The n-grams of a word count together as one word.
            sizes = np.fromiter(map(len, grams), dtype=np.int64, count=len(grams))
            score += np.repeat(1 / sizes, sizes) @ self.logs[[*chain.from_iterable(grams)]]
        # Neighbouring words aren't independent evidence, hence the root.
        odds = np.exp((score - score.max()) / math.sqrt(len(found)))
        best = int(np.argmax(score))
        return self.languages[best], float(odds[best] / odds.sum())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("language", pa.string()), ("term", pa.string()), ("n", pa.int64())]
    counts: dict[str, Counter[str]] = defaultdict(Counter)

    def flush():
        rows = [(language, w, n) for language, words in counts.items() for w, n in words.items()]
        for at in range(0, len(rows), 100_000):
            yield batch(schema, *zip(*rows[at : at + 100_000], strict=True))
        counts.clear()

    for part in batches:
        for language, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
            counts[language].update(WORD.findall(text.as_py().lower()))
        if sum(map(len, counts.values())) > 400_000:
            yield from flush()
    yield from flush()


def _count_terms(longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words as they are, and the n-grams of all lengths in them."""
    schema = [("language", pa.string()), ("size", pa.int32()), ("term", pa.string()), ("n", pa.int64())]
    counts: dict[tuple[str, int], Counter[str]] = defaultdict(Counter)

    def flush():
        for (language, size), grams in counts.items():
            yield batch(schema, [language] * len(grams), [size] * len(grams), list(grams), list(grams.values()))
        counts.clear()

    for part in batches:
        languages, words, numbers = (part.column(i).to_pylist() for i in range(3))
        yield batch(schema, languages, [0] * len(words), words, numbers)
        for size in range(1, longest + 1):
            for language, word, n in zip(languages, words, numbers, strict=True):
                grams = counts[language, size]
                for gram in _grams(word, size):
                    grams[gram] += n
        if sum(map(len, counts.values())) > 400_000:
            yield from flush()
    yield from flush()


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    min_share: float = 1e-5,
    longest: int = 4,
) -> LanguageModel:
    """Fit a model on every row that has a text and a language.

    Terms that make up less than ``min_share`` of their kind in every language
    are left out, so a language adds at most ``1 / min_share`` terms of each
    length, however large the corpus.
    """
    rows = documents.select(F.col(language_column).cast("string").alias("language"), F.col(text_column)).dropna()
    words = map_batches(rows, _count_words, "language string, term string, n long").groupBy("language", "term").agg(F.sum("n").alias("n"))
    terms = (
        map_batches(words, partial(_count_terms, longest), "language string, size int, term string, n long")
        .groupBy("language", "size", "term")
        .agg(F.sum("n").alias("n"))
    )
    terms = materialize(terms)
    totals = {(r["language"], r["size"]): r["n"] for r in terms.groupBy("language", "size").agg(F.sum("n").alias("n")).collect()}
    least = {key: max(2, min_share * n) for key, n in totals.items()}
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    if least:
        bound = F.create_map(*[F.lit(v) for (language, size), n in least.items() for v in (f"{size} {language}", float(n))])
        frequent = terms.where(F.col("n") >= F.element_at(bound, F.concat_ws(" ", "size", "language")))
        for r in frequent.collect():
            counts[r["term"]][r["language"]] = r["n"]
    return LanguageModel(counts, totals, longest)


def _identify(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("id", None), ("language", pa.string()), ("score", pa.float64())]
    for part in batches:
        found = [model.value.predict(x.as_py()) for x in part.column(1)]
        yield batch(schema, part.column(0), [x[0] for x in found], [x[1] for x in found])


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, language, score`` of every row; ``und`` with score 0 for a text without letters."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(documents[id_column].alias("id"), F.col(text_column).alias("text"))
    return map_batches(rows, partial(_identify, shared), f"id {type_of(documents, id_column)}, language string, score double")
