"""Near-duplicate embeddings, found among neighbours in random sort orders.

Each of several passes gives every vector a few random hashes (the direction,
among random ones, that it points to most) and sorts all vectors by them.  Close
vectors agree in most hashes, so they come to stand near each other in some
pass; each vector is compared with the next ones in the order.  Hot groups do no
harm: equal hashes only make a longer run in a sorted table.

The sorted rows carry vectors rounded to bytes, with the size of the rounding
error, so that most pairs are decided there; the few too close to call are
compared in double precision.  Pairs that pass are united over all passes.

Within the groups found, links are then counted exactly.  Small groups are
compared whole.  In larger ones all vectors within half the angle of the group's
centre are linked to each other, since angles obey the triangle inequality; only
the others are compared, in blocks spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, cos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.components import connected_components
from tidemark.llm.texts import map_batches, type_of
from tidemark.operators.materialize import join_by_size, materialize
from tidemark.session import scratch_dir

PASSES = 8
CODES = 5
DIRECTIONS = 32
WINDOW = 32
# Groups up to this size are compared whole, in one task.
BLOCK = 4096
# Room for rounding in double precision.
SLACK = 1e-9


def unit_rows(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors in double precision, one pair per vector length.

    Vectors that are null, empty or zero, or hold null or non-finite entries, are left out.
    """
    lengths = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy()), 0)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
        matrix = flat.to_numpy(zero_copy_only=False).reshape(-1, length)
        largest = np.abs(matrix).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        matrix = matrix[usable] / largest[usable, None]
        yield rows[usable], matrix / np.linalg.norm(matrix, axis=1)[:, None]


@cache
def _directions(length: int, passes: int) -> np.ndarray:
    """Random directions of all hashes of all passes, one per column."""
    random = np.random.default_rng(length)
    return random.standard_normal((length, passes * CODES * DIRECTIONS), dtype=np.float32)


def _hashes(units: np.ndarray, passes: int) -> np.ndarray:
    """One byte per vector, pass and hash: the nearest direction or its opposite."""
    along = (units.astype(np.float32) @ _directions(units.shape[1], passes)).reshape(-1, DIRECTIONS)
    nearest = np.abs(along).argmax(axis=1)
    opposite = along[np.arange(len(along)), nearest] < 0
    return (2 * nearest + opposite).astype(np.uint8).reshape(-1, passes, CODES)


def _sorted_passes(vectors: DataFrame, passes: int) -> DataFrame:
    """All vectors once per pass, in the order of their hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, units in unit_rows(batch.column(1)):
                scale = np.abs(units).max(axis=1) / 127
                rounded = np.rint(units / scale[:, None])
                error = np.linalg.norm(units - rounded * scale[:, None], axis=1)
                codes = _hashes(units, passes)
                ids = batch.column(0).take(pa.array(rows))
                values = pa.array([r.tobytes() for r in rounded.astype(np.int8)], pa.binary())
                for number in range(passes):
                    start = units.shape[1].to_bytes(4, "big") + bytes([number])
                    keys = pa.array([start + c.tobytes() for c in codes[:, number]], pa.binary())
                    yield pa.record_batch(
                        [keys, ids, values, pa.array(scale), pa.array(error)], ["key", "id", "rounded", "scale", "error"]
                    )

    schema = f"key binary, id {type_of(vectors, 'id')}, rounded binary, scale double, error double"
    return map_batches(vectors, hashed, schema).repartitionByRange("key", "id").sortWithinPartitions("key", "id")


def _labels(parents: np.ndarray) -> np.ndarray:
    """The first element of each row's chain of parents."""
    while True:
        further = parents[parents]
        if np.array_equal(further, parents):
            return parents
        parents = further


def _neighbour_links(rounded, scale, error, first: int, window: int, limit: float):
    """Sure links, thinned to what connects the same rows, and pairs too close to call.

    Rows from ``first`` on are compared with up to ``window`` rows before them.
    """
    sure, unsure = [], []
    for start in range(first, len(rounded), 256):
        low, high = max(0, start - window), min(start + 256, len(rounded))
        alike = (rounded[start:high] @ rounded[low:high].T) * np.outer(scale[start:high], scale[low:high])
        apart = np.arange(start, high)[:, None] - np.arange(low, high)[None, :]
        room = error[start:high, None] + (1 + error[start:high, None]) * error[None, low:high] + 1e-5
        compared = (apart > 0) & (apart <= window)
        for found, pairs in ((compared & (alike - room >= limit), sure), (compared & (np.abs(alike - limit) < room), unsure)):
            row, other = np.nonzero(found)
            pairs.append(np.stack([row + start, other + low]))
    sure, unsure = np.concatenate(sure, axis=1), np.concatenate(unsure, axis=1)
    nearest = np.full(len(rounded), -1)
    np.maximum.at(nearest, sure[0], sure[1])
    labels = _labels(np.where(nearest >= 0, nearest, np.arange(len(rounded))))
    joined = np.stack([labels[sure[0]], labels[sure[1]]])
    joined = np.unique(joined[:, joined[0] != joined[1]], axis=1)
    chained = np.flatnonzero(nearest >= 0)
    return np.concatenate([np.stack([chained, labels[chained]]), joined], axis=1), unsure


def _candidate_links(ordered: DataFrame, window: int, limit: float) -> DataFrame:
    """``a, b, sure``: links among neighbours; those that are not sure need an exact check."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if before is not None:
                table = pa.concat_tables([before, table])
            lengths = pc.binary_length(table["rounded"]).to_numpy()
            first = 0 if before is None else len(before)
            for length in np.unique(lengths[first:]):
                rows = np.flatnonzero(lengths == length)
                part = table.take(pa.array(rows))
                rounded = np.frombuffer(b"".join(part["rounded"].to_pylist()), np.int8).reshape(-1, length)
                numbers = [part[c].to_numpy() for c in ("scale", "error")]
                found = _neighbour_links(rounded.astype(np.float32), *numbers, int((rows < first).sum()), window, limit)
                for pairs, sure in zip(found, (True, False), strict=True):
                    ids = [part["id"].combine_chunks().take(pa.array(side)) for side in pairs]
                    yield pa.record_batch([*ids, pa.array([sure] * len(ids[0]), pa.bool_())], ["a", "b", "sure"])
            before = table.slice(max(0, len(table) - window))

    id_type = type_of(ordered, "id")
    found = map_batches(ordered, compare, f"a {id_type}, b {id_type}, sure boolean").where("a <> b")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "sure").groupBy("a", "b").agg(
        F.max("sure").alias("sure")
    )


def _cosines(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """``pairs`` with ``cosine`` of two vector columns, null where they can't be compared."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.full(len(batch), np.nan)
            sides = [{u.shape[1]: (rows, u) for rows, u in unit_rows(batch[side])} for side in (left, right)]
            for length in sides[0].keys() & sides[1].keys():
                (rows, units), (others, vectors) = (side[length] for side in sides)
                shared, at, of = np.intersect1d(rows, others, return_indices=True)
                cosine[shared] = (units[at] * vectors[of]).sum(axis=1)
            kept = [c for c in batch.schema.names if c not in (left, right)]
            columns = [*(batch[c] for c in kept), pa.array(cosine, mask=np.isnan(cosine))]
            yield pa.record_batch(columns, [*kept, "cosine"])

    kept = ", ".join(f"`{c}` {type_of(pairs, c)}" for c in pairs.columns if c not in (left, right))
    return map_batches(pairs, compare, f"{kept}, cosine double")


def _links_in_small_groups(members: DataFrame, limit: float) -> DataFrame:
    """``id, n_links`` by comparing each group whole."""

    def count(group: pa.Table) -> pa.Table:
        links = np.zeros(len(group), np.int64)
        for rows, units in unit_rows(group["vector"].combine_chunks()):
            for start in range(0, len(rows), 512):
                links[rows[start : start + 512]] = (units[start : start + 512] @ units.T >= limit).sum(axis=1) - 1
        return pa.table({"id": group["id"], "n_links": links})

    return members.groupBy("component").applyInArrow(count, f"id {type_of(members, 'id')}, n_links bigint")


def _centres(members: DataFrame) -> DataFrame:
    """``component, centre``: the sum of each group's unit vectors."""
    schema = f"component {type_of(members, 'component')}, centre array<double>"
    id_type = to_arrow_type(members.schema["component"].dataType)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            groups = np.array(batch["component"].to_pylist(), dtype=object)
            for rows, units in unit_rows(batch["vector"]):
                for group in set(groups[rows]):
                    sums[group] = sums.get(group, 0) + units[groups[rows] == group].sum(axis=0)
        centres = pa.array(list(sums.values()), pa.list_(pa.float64()))
        yield pa.record_batch([pa.array(list(sums), id_type), centres], ["component", "centre"])

    def total(group: pa.Table) -> pa.Table:
        centre = np.sum(group["centre"].to_pylist(), axis=0)
        return pa.table({"component": group["component"][:1], "centre": pa.array([centre], pa.list_(pa.float64()))})

    return map_batches(members.select("component", "vector"), partial, schema).groupBy("component").applyInArrow(total, schema)


def _links_in_large_groups(members: DataFrame, limit: float, block: int) -> DataFrame:
    """``id, n_links``: the inner vectors are all linked; the outer ones are compared in blocks."""
    placed = join_by_size(members, materialize(_centres(members)), "component")
    keep = placed.select("id", "component", "vector", F.col("vector").alias("other"), "centre")
    inner = F.coalesce(F.col("cosine") >= cos(acos(limit) / 2) + SLACK, F.lit(False))
    placed = _cosines(keep, "other", "centre").select("id", "component", "vector", inner.alias("inner"))
    folder = scratch_dir(members.sparkSession, "vector-groups")
    placed.write.parquet(folder)
    placed = members.sparkSession.read.parquet(folder)
    sizes = materialize(
        placed.groupBy("component").agg(
            F.count_if("inner").alias("n_inner"), F.count("*").alias("n"), F.count_if(~F.col("inner")).alias("n_outer")
        )
    )
    placed = join_by_size(placed, sizes, "component")
    known = placed.where("inner").select("id", (F.col("n_inner") - 1).alias("n_links"))
    # Every block of members meets every block of outer vectors of its group once.
    blocks = {"n": F.ceil(F.col("n") / block).cast("int"), "n_outer": F.ceil(F.col("n_outer") / block).cast("int")}
    sides = []
    for outer, own, across in ((False, "n", "n_outer"), (True, "n_outer", "n")):
        mine = F.pmod(F.xxhash64("id"), blocks[own]).cast("int").alias("mine")
        rows = placed.where("n_outer > 0" + (" and not inner" if outer else ""))
        spread = rows.select(
            "id", "component", "vector", "inner", mine, F.explode(F.sequence(F.lit(0), blocks[across] - 1)).alias("theirs")
        )
        order = ("theirs", "mine") if outer else ("mine", "theirs")
        place = [F.col(c).alias(name) for c, name in zip(order, ("row", "column"), strict=True)]
        sides.append(spread.select("id", "component", "vector", "inner", F.lit(outer).alias("asks"), *place))

    def count(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        inner = group["inner"].to_numpy()
        links = np.zeros(len(group), np.int64)
        for rows, units in unit_rows(group["vector"].combine_chunks()):
            asking, asked = rows[asks[rows]], rows[~asks[rows]]
            found = units[~asks[rows]] @ units[asks[rows]].T >= limit
            links[asking] = found.sum(axis=0)
            links[asked] = found.sum(axis=1) * inner[asked]
        return pa.table({"id": group["id"], "n_links": links})

    compared = sides[0].union(sides[1]).groupBy("component", "row", "column")
    outer = compared.applyInArrow(count, f"id {type_of(members, 'id')}, n_links bigint")
    itself = placed.where(~F.col("inner")).select("id", F.lit(-1).cast("bigint").alias("n_links"))
    return known.union(outer).union(itself).groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    limit: float = 0.9,
    passes: int = PASSES,
    window: int = WINDOW,
    block: int = BLOCK,
) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``df``.

    ``n_links`` counts the other vectors of the same group whose cosine is at
    least ``limit`` (between 0 and 1), ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks one vector of each group.  Vectors that are null, empty, zero or hold null or
    non-finite entries have no links, nor have vectors of different lengths with
    each other.  Rows that share an id count as one vector, the least of them;
    rows without an id have no links and are kept.
    """
    vectors = df.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    named = vectors.where("id is not null")
    links = materialize(_candidate_links(_sorted_passes(named, passes), window, limit))
    ids = materialize(links.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    folder = scratch_dir(df.sparkSession, "near-vectors")
    join_by_size(named, ids, "id").groupBy("id").agg(F.min("vector").alias("vector")).write.parquet(folder)
    members = df.sparkSession.read.parquet(folder)
    sides = [members.select(F.col("id").alias(end), F.col("vector").alias(f"{end}_vector")) for end in ("a", "b")]
    close = _cosines(links.where("not sure").drop("sure").join(sides[0], "a").join(sides[1], "b"), "a_vector", "b_vector")
    verified = links.where("sure").select("a", "b").union(close.where(F.col("cosine") >= limit).select("a", "b"))
    groups = materialize(connected_components(verified).select(F.col("node").alias("id"), "component"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    placed = members.join(groups.join(sizes, "component"), "id")
    counted = _links_in_small_groups(placed.where(F.col("size") <= block), limit)
    large = placed.where(F.col("size") > block)
    if not sizes.where(F.col("size") > block).isEmpty():
        counted = counted.union(_links_in_large_groups(large, limit, block))
    found = materialize(groups.join(counted, "id").select("id", "component", "n_links"))
    component = F.coalesce("component", "id")
    return join_by_size(vectors.select("id"), found, "id", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
