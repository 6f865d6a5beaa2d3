"""Document fingerprints from the terms of a middling document frequency (I-Match).

Terms that stand in very many documents say little about one of them, and very
rare ones are often errors.  A fingerprint therefore uses only the lexicon of
terms whose share of documents lies in a band.  A document's distinct lexicon
terms are sorted, and many random subsets of the lexicon are hashed, each giving
one byte from the terms it shares with the document.  A change to the text
alters only the subsets that hold a changed term.  Subsets come in several
densities, so that short and long documents both have some that survive.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.neighbours import following, order_ranges
from tidemark.llm.texts import batch, map_batches, type_of, utf8, words
from tidemark.operators.materialize import materialize

# A subset of density k holds a term with probability 2**-k.
DENSITIES = (2, 4, 6, 8, 10)
SUBSETS = 24
_SHIFT = np.repeat(np.array([64 - k for k in DENSITIES], dtype=np.uint64), SUBSETS)
_ODD = np.random.default_rng(7).integers(1, 2**63, len(_SHIFT), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FINGERPRINT_BYTES = len(_SHIFT)


def term_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 1)


def fingerprint(text: list[bytes], lexicon: dict[bytes, int], min_terms: int = 4) -> bytes:
    """One byte per subset; 0 marks a subset without any term of the text.

    With fewer than ``min_terms`` lexicon terms all words count instead.
    """
    distinct = set(text)
    terms = [lexicon[w] for w in distinct if w in lexicon]
    if len(terms) < min_terms:
        terms = [term_hash(w) for w in distinct]
    if not terms:
        return bytes(FINGERPRINT_BYTES)
    hashes = np.sort(np.array(terms, dtype=np.uint64))
    result = np.zeros(FINGERPRINT_BYTES, dtype=np.uint64)
    count = np.zeros(FINGERPRINT_BYTES, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096, None]
        member = (part * _ODD) >> _SHIFT == 0
        result += np.where(member, part, np.uint64(0)).sum(axis=0, dtype=np.uint64)
        count += member.sum(axis=0)
    mixed = (result * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return np.where(count > 0, mixed % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8).tobytes()


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Likeness (0 to 1) of fingerprints given as rows of bytes: 1 only for equal ones.

    The share of subsets that agree among those either text has terms in, at the
    density where it is highest.
    """
    shape = (len(left), len(DENSITIES), SUBSETS)
    a, b = left.reshape(shape), right.reshape(shape)
    agree = ((a == b) & (a > 0)).sum(axis=2)
    either = ((a > 0) | (b > 0)).sum(axis=2)
    share = (agree / (either + 1.0)).max(axis=1)
    return np.where((left == right).all(axis=1), 1.0, share)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("term", pa.binary()), ("n", pa.int64())]
    counts: Counter[bytes] = Counter()
    for part in batches:
        for data in part.column(0):
            counts.update(set(words(data.as_py())))
            if len(counts) > 500_000:
                yield batch(schema, list(counts), list(counts.values()))
                counts.clear()
    yield batch(schema, list(counts), list(counts.values()))


def band_lexicon(documents: DataFrame, text_column: str, least: float, most: float) -> list[bytes]:
    """Terms found in a share of ``least`` to ``most`` of all documents.

    There are at most (distinct words per document, on average) / ``least`` of
    them however many documents there are, so the lexicon fits every task.
    """
    data = documents.select(utf8(text_column).alias("data"))
    n = documents.count()
    band = (
        map_batches(data, _count_terms, "term binary, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= max(2, least * n)) & (F.col("n") <= max(2, most * n)))
    )
    return [bytes(r["term"]) for r in band.select("term").collect()]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which must move to where the next one is known."""
    for part in batches:
        packed = pa.array([zlib.compress(x.as_py(), 1) for x in part.column(0)], pa.binary())
        yield pa.RecordBatch.from_arrays([packed, *part.columns[1:]], names=part.schema.names)


def _fingerprints(lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = lexicon.value
    names = ("data", "edited", "n_chars", "edited_sha256", "id", "tie", "range", "guest")
    for part in batches:
        own, edited, sizes, digests = [], [], [], []
        for data, after in zip(part.column(0), part.column(1), strict=True):
            text = zlib.decompress(data.as_py()).decode()
            half = len(text) // 2
            start = zlib.decompress(after.as_py())[: 4 * half].decode(errors="ignore")[:half] if after.is_valid else ""
            changed = (text[: len(text) - half] + start).encode()
            own.append(fingerprint(words(text.encode()), terms))
            edited.append(fingerprint(words(changed), terms))
            sizes.append(len(text))
            digests.append(hashlib.sha256(changed).hexdigest())
        yield batch(
            [(n, None) for n in names],
            pa.array(own, pa.binary()), pa.array(edited, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
            *part.columns[2:],
        )


def _likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        if not part.num_rows:
            continue
        own, edited, after = (
            np.frombuffer(b"".join(part.column(c).to_pylist()), dtype=np.uint8).reshape(-1, FINGERPRINT_BYTES)
            for c in ("data", "edited", "after")
        )
        schema = [(c, None) for c in ("id", "n_chars", "edited_sha256", "data", "edited", "near_edited", "near_next")]
        yield batch(
            schema,
            *(part.column(c) for c in ("id", "n_chars", "edited_sha256", "data", "edited")),
            pa.array(likeness(own, edited)),
            pa.array(likeness(own, after)),
        )


def edit_fingerprints(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least: float = 0.0005,
    most: float = 0.05,
) -> DataFrame:
    """Fingerprints of every text and of the same text with its second half replaced.

    The replacement is as much of the start of the next document (by descending
    id, the first after the last) as fits.  Comparing both with the text's own
    fingerprint shows how well fingerprints tell an edited copy from a different
    document.  Returns ``id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Null counts as empty; equal
    ids follow each other in order of a hash of the text; a null id comes last.
    """
    spark = documents.sparkSession
    lexicon = {w: term_hash(w) for w in band_lexicon(documents, text_column, least, most)}
    shared = spark.sparkContext.broadcast(lexicon)
    kind = type_of(documents, id_column)
    rows = map_batches(
        documents.select(utf8(text_column).alias("data"), documents[id_column].alias("id"), F.xxhash64(text_column).alias("tie")),
        _pack,
        f"data binary, id {kind}, tie long",
    )
    ranges = order_ranges(rows, documents.select(documents[id_column].alias("id")), "id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = ranges.withColumn("after", following("data", "id", "tie")).select("data", "after", "id", "tie", "range", "guest")
    prints = materialize(
        map_batches(
            texts,
            partial(_fingerprints, shared),
            f"data binary, edited binary, n_chars long, edited_sha256 string, id {kind}, tie long, range int, guest boolean",
        )
    )
    compared = map_batches(
        prints.withColumn("after", following("data", "id", "tie")).where("not guest"),
        _likeness,
        f"id {kind}, n_chars long, edited_sha256 string, data binary, edited binary, near_edited double, near_next double",
    )
    return compared.select(
        "id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("data")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
