"""Toxicity scores from the nearest labelled examples.

Labelled documents show which terms go with a label; terms are whole words and
word beginnings of three to eight letters, so that inflected and compounded words count too.
Documents are compared by the exact TF-IDF cosine over these terms.  The
examples stand in an inverted index whose posting lists are cut into blocks with
the largest weight of each, so that blocks which can't hold a nearer example are
passed over.  Near examples vote, weighted by their likeness.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import batch, map_batches, type_of, utf8, words
from tidemark.operators.materialize import materialize

# Shortest and longest beginnings of words that are terms, in letters.
STEMS = (3, 8)


def word_terms(word: bytes) -> tuple[bytes, ...]:
    """The word, and its beginnings, marked as such."""
    shortest, longest = STEMS
    start = word[: (longest + 1) * 4].decode("utf-8", "ignore")
    return (word, *(start[:n].encode() + b"*" for n in range(shortest, min(longest, len(start) - 1) + 1)))


class Vectoriser:
    """Turns texts into unit TF-IDF vectors over the chosen terms."""

    def __init__(self, weights: dict[bytes, float]):
        self.place = {term: i for i, term in enumerate(weights)}
        self.terms = list(weights)
        self.idf = np.array(list(weights.values()))
        self.memo: dict[bytes, tuple[int, ...]] = {}

    def __getstate__(self):
        return self.__dict__ | {"memo": {}}

    def vector(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of a text's terms; empty if it has none."""
        memo, counts = self.memo, Counter()
        text = words(data)
        for word in set(text):
            if (places := memo.get(word)) is None:
                places = tuple(self.place[t] for t in word_terms(word) if t in self.place)
                if len(memo) > 300_000:
                    memo.clear()
                memo[word] = places
            if places:
                n = text.count(word)
                for p in places:
                    counts[p] += n
        if not counts:
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        places = np.array(sorted(counts))
        weight = (1 + np.log([counts[p] for p in places])) * self.idf[places]
        return places, weight / math.sqrt(float(weight @ weight))


class ExampleIndex:
    """Inverted index of example vectors with block maxima; finds the exact nearest ones."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int = 64):
        self.block, self.size = block, len(vectors)
        blocks = max(1, -(-self.size // block))
        postings: list[list[tuple[int, float]]] = [[] for _ in range(n_terms)]
        for example, (places, weights) in enumerate(vectors):
            for p, w in zip(places.tolist(), weights.tolist(), strict=True):
                postings[p].append((example, w))
        self.examples = [np.array([e for e, _ in p], dtype=np.int64) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        # Per term: where each block starts in its list, and the block's largest weight.
        self.starts = [np.searchsorted(e, np.arange(blocks + 1) * block) for e in self.examples]
        self.most = np.zeros((n_terms, blocks))
        for p, (e, w) in enumerate(zip(self.examples, self.weights, strict=True)):
            np.maximum.at(self.most[p], e // block, w)

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above 0 and their cosines; ties go to the first."""
        bound = weights @ self.most[places]
        best_at, best = np.zeros(0, dtype=np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or (len(best) == k and bound[b] < best[-1] - 1e-12):
                break
            score = np.zeros(self.block)
            for p, w in zip(places, weights, strict=True):
                part = slice(self.starts[p][b], self.starts[p][b + 1])
                score[self.examples[p][part] - b * self.block] += w * self.weights[p][part]
            found = np.flatnonzero(score)
            at = np.concatenate([best_at, found + b * self.block])
            all_scores = np.concatenate([best, score[found]])
            order = np.lexsort((at, -np.round(all_scores, 12)))[:k]
            best_at, best = at[order], all_scores[order]
        return best_at, best


class ToxicityModel(NamedTuple):
    vectoriser: Vectoriser
    index: ExampleIndex
    ids: list
    toxic: np.ndarray
    # What a toxic and another example's vote counts for, to undo the balanced choice of examples.
    votes: tuple[float, float]
    # Share of toxic documents among those without any of the terms, and among all.
    without_terms: float
    overall: float
    neighbours: int

    def score(self, data: bytes) -> tuple[float, list, list[str]]:
        """How likely the text is toxic, the nearest examples' ids, and the terms it shares with them."""
        places, weights = self.vectoriser.vector(data)
        if not len(places):
            return self.without_terms, [], []
        at, near = self.index.nearest(places, weights, self.neighbours)
        vote = near * np.where(self.toxic[at], *self.votes)
        score = (vote[self.toxic[at]].sum() + 0.5 * self.overall) / (vote.sum() + 0.5)
        terms = [self.vectoriser.terms[p].decode("utf-8", "replace") for p in places[np.argsort(-weights)][:5]]
        return float(score), [self.ids[i] for i in at[:5]], terms


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("term", pa.binary()), ("toxic", pa.int64()), ("n", pa.int64())]
    counts = (Counter(), Counter())

    def flush():
        terms = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(terms), 100_000):
            some = terms[at : at + 100_000]
            yield batch(schema, some, [counts[1][t] for t in some], [counts[0][t] + counts[1][t] for t in some])
        counts[0].clear()
        counts[1].clear()

    for part in batches:
        for label, data in zip(part.column(0).to_pylist(), part.column(1), strict=True):
            counts[label].update({t for w in set(words(data.as_py())) for t in word_terms(w)})
        if len(counts[0]) + len(counts[1]) > 400_000:
            yield from flush()
    yield from flush()


def _vectors(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("id", None), ("label", None), ("places", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64()))]
    for part in batches:
        found = [shared.value.vector(x.as_py()) for x in part.column(2)]
        yield batch(schema, part.column(0), part.column(1), [f[0] for f in found], [f[1] for f in found])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labels: int = 30_000,
    max_terms: int = 2_000,
    examples_per_label: int = 3_000,
    min_association: float = 30.0,
    min_share: float = 0.01,
    neighbours: int = 7,
) -> ToxicityModel:
    """Choose terms from labelled documents and index a bounded number of examples.

    ``labels`` holds ids and labels (above 0: toxic); null ids and labels are
    ignored.  The model is fitted on at most ``max_labels`` of them, chosen by a
    hash of the id, so the labels reach every task without moving any text.
    Terms count if toxic documents have them more often than others, with a
    log-likelihood ratio of at least ``min_association``, and ``min_share`` of
    toxic documents have them (rarer ones often only mark copies of one
    document); the best ``max_terms`` are used.  The index holds up to
    ``examples_per_label`` documents with such terms.  Without any labelled
    document every text scores 0.
    """
    chosen_labels = (
        labels.select(F.col(id_column).alias("labelled"), F.col(label_column).alias("label"))
        .dropna()
        .orderBy(F.xxhash64("labelled"), "labelled", "label")
        .limit(max_labels)
    )
    rows = documents.join(F.broadcast(chosen_labels), documents[id_column] == F.col("labelled")).select(
        documents[id_column].alias("id"), (F.col("label") > 0).cast("int").alias("label"), utf8(text_column).alias("data")
    )
    all_n, all_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not all_n:
        return ToxicityModel(Vectoriser({}), ExampleIndex([], 0), [], np.zeros(0, dtype=bool), (1.0, 1.0), 0.0, 0.0, neighbours)
    counts = (
        map_batches(rows.select("label", "data"), _count_terms, "term binary, toxic long, n long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    )
    toxic, n, p = F.col("toxic"), F.col("n"), all_toxic / all_n

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    rest_toxic, rest = F.lit(all_toxic) - toxic, F.lit(all_n) - n
    ratio = 2 * (
        part(toxic, n * p) + part(n - toxic, n * (1 - p)) + part(rest_toxic, rest * p) + part(rest - rest_toxic, rest * (1 - p))
    )
    common = (toxic > n * p) & (toxic >= max(2, min_share * all_toxic))
    chosen = counts.where(common).withColumn("ratio", ratio).where(F.col("ratio") >= min_association).orderBy(F.desc("ratio"), "term").limit(max_terms)
    vectoriser = Vectoriser({bytes(r["term"]): math.log(1 + all_n / r["n"]) for r in chosen.collect()})
    shared = documents.sparkSession.sparkContext.broadcast(vectoriser)
    vectors = materialize(
        map_batches(
            rows,
            partial(_vectors, shared),
            f"id {type_of(documents, id_column)}, label int, places array<long>, weights array<double>",
        )
    )
    size = {r["label"]: (r["n"], r["some"]) for r in vectors.groupBy("label").agg(
        F.count("*").alias("n"), F.count(F.when(F.size("places") > 0, 1)).alias("some")).collect()}
    kept, votes = [], []
    for label in (1, 0):
        picked = vectors.where((F.col("label") == label) & (F.size("places") > 0)).orderBy(
            F.xxhash64("id", "places"), "id"
        ).limit(examples_per_label).collect()
        kept += picked
        votes.append(size.get(label, (0, 0))[1] / max(1, len(picked)))
    kept.sort(key=lambda r: (r["places"], str(r["id"])))
    without = {label: n - some for label, (n, some) in size.items()}
    overall = all_toxic / all_n
    return ToxicityModel(
        vectoriser,
        ExampleIndex([(np.array(r["places"]), np.array(r["weights"])) for r in kept], len(vectoriser.terms)),
        [r["id"] for r in kept],
        np.array([r["label"] == 1 for r in kept], dtype=bool),
        tuple(v / (max(votes) or 1.0) for v in votes),
        (without.get(1, 0) + overall) / (sum(without.values()) + 1),
        overall,
        neighbours,
    )


def _score(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("id", None), ("score", pa.float64()), ("examples", None), ("terms", pa.list_(pa.string()))]
    for part in batches:
        found = [model.value.score(x.as_py()) for x in part.column(1)]
        examples = pa.array([f[1] for f in found], pa.list_(part.schema.field(0).type))
        yield batch(schema, part.column(0), [f[0] for f in found], examples, [f[2] for f in found])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` (0 to 1), and as evidence the nearest ``examples`` and shared ``terms``.

    One row per input row.  A null or empty text has no terms and scores as such
    documents do.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = type_of(documents, id_column)
    return map_batches(
        documents.select(documents[id_column].alias("id"), utf8(text_column).alias("data")),
        partial(_score, shared),
        f"id {kind}, score double, examples array<{kind}>, terms array<string>",
    )


def without_toxic(documents: DataFrame, model: ToxicityModel, text_column: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def accepted(texts):
        return texts.map(lambda text: model_score(shared, text) < limit)

    return documents.where(accepted(F.col(text_column)))


def model_score(shared, text: str | None) -> float:
    return shared.value.score((text or "").encode())[0]
