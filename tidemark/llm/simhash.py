"""Near-duplicate detection by SimHash and a generalised pigeonhole search.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits``.  The bits are dealt into parts so that correlated ones stand
together, and each part gets an own threshold ``t``.  If the numbers ``t + 1``
add up to ``max_bits + 1``, every pair within ``max_bits`` is within the threshold
of at least one part.  Dynamic programming picks the number of parts and the
thresholds with the lowest estimated cost of keys and comparisons, so the plan
follows the number of fingerprints.  Documents that share a key for a part are
compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.texts import batch, map_batches, type_of, utf8
from tidemark.operators.materialize import materialize

BITS = 64
# Estimated cost of comparing a pair, relative to writing and sorting one key.
COMPARE_COST = 0.005
# Groups above this size are searched breadth-first instead of pair by pair.
SMALL_GROUP = 48


def simhash(data: bytes, shingle_words: int, seed: int) -> int:
    """The fingerprint of a text: each bit as in most of its shingles' hashes."""
    text = data.lower().split()
    if not text:
        return 0
    sizes = np.fromiter(map(len, text), dtype=np.int64, count=len(text))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    width = min(shingle_words, len(text))
    starts, ends = starts[: len(text) - width + 1].tolist(), ends[width - 1 :].tolist()
    joined = b" ".join(text)
    digest, total = xxhash.xxh64_digest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), 65_536):
        hashes = b"".join(
            [digest(joined[a:b], seed) for a, b in zip(starts[at : at + 65_536], ends[at : at + 65_536], strict=True)]
        )
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).view(np.uint64).reshape(-1, 8)
        # Eight counters to a word; 255 rows can't overflow one.
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        total += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(starts)).tobytes(), "big")


def _hash_texts(shingle_words: int, seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("id", None), ("key", None), ("fingerprint", pa.int64())]
    for part in batches:
        prints = [simhash(x.as_py(), shingle_words, seed) for x in part.column(2)]
        signed = np.array(prints, dtype=np.uint64).view(np.int64)
        yield batch(schema, part.column(0), part.column(1), pa.array(signed))


class Part(NamedTuple):
    """A group of bits and how many of them may differ (-1: the part is not searched)."""

    bits: tuple[int, ...]
    threshold: int


def _keys_per_value(width: int, threshold: int) -> float:
    """Keys a fingerprint gets: its own value, and values one bit away."""
    return (0, 1, 1 + width / 2, 1 + width)[threshold + 1]


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal bits into parts of equal size, each filled with the bits most correlated to it."""
    left, groups = set(range(len(correlation))), []
    strength = np.abs(correlation - np.diag(np.diag(correlation)))
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (strength[b, sorted(left)].max(initial=0), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (strength[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def allocate(groups: list[tuple[int, ...]], differ: np.ndarray, rows: int, max_bits: int) -> tuple[float, list[Part]]:
    """Cheapest thresholds for the given parts, and their estimated cost.

    ``differ`` is how likely each bit differs between two documents.
    """
    best: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
    for bits in groups:
        same = float(np.prod(1 - differ[list(bits)]))
        options = []
        for threshold in (-1, 0, 1, 2):
            keys = rows * _keys_per_value(len(bits), threshold)
            options.append((threshold, keys + COMPARE_COST * keys * keys / 2 * same))
        step: dict[int, tuple[float, list[Part]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in options:
                total = used + threshold + 1
                if total <= max_bits + 1 and cost + more < step.get(total, (np.inf,))[0]:
                    step[total] = (cost + more, [*chosen, Part(bits, threshold)])
        best = step
    return best.get(max_bits + 1, (np.inf, []))


def plan_search(together: np.ndarray, rows: int, max_bits: int) -> list[Part]:
    """Parts and thresholds from counts of how often two bits are set together."""
    share = together / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = (share - np.outer(p, p)) / np.outer(spread, spread)
    plans = [
        allocate(group_bits(correlation, parts), 2 * p * (1 - p), rows, max_bits)
        for parts in range(1, max_bits + 2)
        if 3 * parts >= max_bits + 1
    ]
    return [part for part in min(plans, key=lambda x: x[0])[1] if part.threshold >= 0]


def _as_bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype(">i8").view(np.uint8)).reshape(-1, BITS)


def _bits_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS))
    for part in batches:
        bits = _as_bits(part.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
        total += bits.T @ bits
    yield batch([("pair", None), ("n", None)], pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64)))


def _emit_keys(parts: list[Part], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [("part", None), ("key", None), ("fingerprint", None)]
    for rows in batches:
        prints = rows.column(0).to_numpy(zero_copy_only=False)
        bits = _as_bits(prints)
        for number, part in enumerate(parts):
            weights = np.int64(1) << np.arange(len(part.bits) - 1, -1, -1, dtype=np.int64)
            own = bits[:, part.bits].astype(np.int64)
            value = np.zeros(len(prints), dtype=np.int64)
            for i, weight in enumerate(weights):
                value += own[:, i] * weight
            keys, members = [value], [prints]
            for i, weight in enumerate(weights if part.threshold > 0 else ()):
                # With threshold 1, setting the bit on the side that lacks it is enough.
                moved = slice(None) if part.threshold > 1 else own[:, i] == 0
                keys.append(value[moved] ^ weight)
                members.append(prints[moved])
            keys, members = np.concatenate(keys), np.concatenate(members)
            for at in range(0, len(keys), 100_000):
                key = keys[at : at + 100_000]
                yield batch(
                    schema,
                    pa.array(np.full(len(key), number, dtype=np.int32)),
                    pa.array(key),
                    pa.array(members[at : at + 100_000]),
                )


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Unsigned, because bitwise_count looks at the absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same members as all pairs within ``max_bits`` do.

    Goes breadth-first: each member is compared with those not reached yet, so a
    group of mutual near copies costs little and gives one link per member.
    """
    rest, ends, starts = prints, [], []
    queue: list[np.ndarray] = []
    while len(rest):
        if queue:
            here = queue.pop()
        else:
            here, rest = rest[0], rest[1:]
        near = _distance(rest, here) <= max_bits
        if near.any():
            found = rest[near]
            ends.append(found)
            starts.append(np.full(len(found), here))
            queue.extend(found)
            rest = rest[~near]
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def _link_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``group``."""
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    sizes = np.diff(edges)
    a, b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for i in np.flatnonzero(sizes > SMALL_GROUP):
        left, right = spanning_links(np.unique(prints[edges[i] : edges[i + 1]]), max_bits)
        a.append(left)
        b.append(right)
    kept = np.repeat(sizes <= SMALL_GROUP, sizes)
    group, prints = group[kept], prints[kept]
    for step in range(1, min(SMALL_GROUP, len(group))):
        at = np.flatnonzero(group[step:] == group[:-step])
        if not len(at):
            break
        left, right = prints[at], prints[at + step]
        near = (_distance(left, right) <= max_bits) & (left != right)
        a.append(left[near])
        b.append(right[near])
    return np.concatenate(a), np.concatenate(b)


def _find_links(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by group; the last group of a batch waits for the next."""
    schema = [("a", None), ("b", None)]
    held = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    for part in batches:
        if not part.num_rows:
            continue
        group, prints = (
            np.concatenate([old, part.column(i).to_numpy(zero_copy_only=False)]) for i, old in enumerate(held)
        )
        cut = int(np.flatnonzero(np.r_[True, group[1:] != group[:-1]])[-1])
        held = (group[cut:], prints[cut:])
        if cut:
            yield batch(schema, *map(pa.array, _link_groups(group[:cut], prints[:cut], max_bits)))
    if len(held[0]):
        yield batch(schema, *map(pa.array, _link_groups(*held, max_bits)))


def fingerprint_links(prints: DataFrame, max_bits: int, group_rows: int = 20_000) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints as all pairs within ``max_bits`` would.

    Keys shared by more than ``group_rows`` fingerprints are searched in blocks,
    every block with every other, in tasks of their own.
    """
    together = np.zeros(BITS * BITS)
    for pair, n in map_batches(prints, _bits_together, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        together[pair] = n
    parts = plan_search(together.reshape(BITS, BITS), prints.count(), max_bits)
    keyed = map_batches(prints, partial(_emit_keys, parts), "part int, key long, fingerprint long")
    large = (
        keyed.groupBy("part", "key")
        .agg(F.ceil(F.count("*") / group_rows).cast("int").alias("blocks"))
        .where("blocks > 1")
    )
    blocks, own = F.coalesce("blocks", F.lit(1)), F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    grouped = keyed.join(large, ["part", "key"], "left").select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), blocks - 1),
                lambda other: F.xxhash64("part", "key", F.least(own, other), F.greatest(own, other)),
            )
        ).alias("group"),
        "fingerprint",
    )
    return map_batches(
        grouped.repartition("group").sortWithinPartitions("group"), partial(_find_links, max_bits), "a long, b long"
    )


def near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``id, key`` (a hash of id and text),
    ``fingerprint`` (as a signed number) and ``component_id``, the smallest id
    that links reach, its own included.  Texts are lower-cased (A-Z), split at
    ASCII white space and hashed in runs of ``shingle_words`` words; a shorter
    text is one run, and a null, empty or blank one has fingerprint zero.  A null
    id never becomes a ``component_id`` unless its group has no other.
    """
    rows = documents.select(
        documents[id_column].alias("id"), F.xxhash64(id_column, text_column).alias("key"), utf8(text_column).alias("data")
    )
    hashed = materialize(
        map_batches(
            rows,
            partial(_hash_texts, shingle_words, seed),
            f"id {type_of(documents, id_column)}, key long, fingerprint long",
        )
    )
    first = materialize(hashed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    members = first.join(linked, F.col("fingerprint") == F.col("node"))
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = materialize(
        first.join(
            members.join(smallest, "component").select("node", "smallest"), F.col("fingerprint") == F.col("node"), "left"
        ).select(F.col("fingerprint").alias("print"), F.coalesce("smallest", "first").alias("component_id"))
    )
    return hashed.join(groups, F.col("fingerprint") == F.col("print")).drop("print")


def one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each group one with the smallest id stays."""
    found = near_copies(documents, id_column, text_column, **options)
    kept = (
        found.where(F.col("id").eqNullSafe(F.col("component_id")))
        .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")))
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    rows = documents.select(F.xxhash64(id_column, text_column).alias("key"), F.struct("*").alias("row"))
    # Rows that repeat both id and text share a key; any one of them will do.
    return rows.join(kept, "key").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
