"""Prefix trie of conversations: which turns many of them share from the start.

Conversations are sorted by their sequences of turns, so those that share a
prefix stand together.  Neighbours are linked by the number of turns they have in
common, and the links are taken in descending order: each one joins two runs of
conversations, and the joined run is a node of the trie whose prefix has that many
turns.  Turns between two such nodes follow without branching.

Every range of the sorted table builds its own forest this way.  Only nodes that
hold its first or last conversation can continue in other ranges.  Each range sums
up what lies between those nodes in a few pieces, and the pieces of all ranges are
joined by the same procedure: their number grows with the ranges, not with the
conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.texts import map_batches
from tidemark.operators.materialize import join_by_size, materialize
from tidemark.session import scratch_dir

DIGEST = 16
# Ids listed in one string when the members of a node are hashed.
IDS_PER_PART = 2000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = [("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS)]
# Sums over a piece, and the turns that its first conversation shares with the one before.
RUN = [("shared", pa.int32()), ("depth", pa.int32()), ("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS)]
# A row holds either a closed node or a piece.
FOREST = pa.schema(
    [
        ("kind", pa.string()),
        ("part", pa.int32()),
        ("piece", pa.int32()),
        ("node", pa.struct([*NODE, ("ends_sha256", pa.string())])),
        ("run", pa.struct(RUN)),
        ("border", pa.struct([("turns", pa.binary()), ("sizes", pa.list_(pa.int64()))])),
        ("ends", pa.list_(pa.string())),
    ]
)
JOINED = pa.schema(
    [("part", pa.int32()), ("piece", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int32()), ("nodes", pa.list_(pa.struct(NODE)))]
)


def turn_sequences(
    turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str
) -> DataFrame:
    """``conv_id, turns, sizes``: each conversation's turn digests in one value, and their texts' bytes."""
    of_role, of_text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.octet_length(of_role).cast("string"), F.lit(":"), of_role, of_text).cast("binary"))
    one = F.struct(F.col(turn).alias("at"), digest.alias("digest"), F.octet_length(of_text).cast("bigint").alias("size"))
    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_id).cast("bigint").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return gathered.select("conv_id", F.unhex(F.array_join("all.digest", "")).alias("turns"), F.col("all.size").alias("sizes"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences of digests share from the start."""
    same, most = 0, min(len(a), len(b)) // DIGEST
    if a[: most * DIGEST] == b[: most * DIGEST]:
        return most
    while most - same > 1:
        middle = (same + most) // 2
        if a[same * DIGEST : middle * DIGEST] == b[same * DIGEST : middle * DIGEST]:
            same = middle
        else:
            most = middle
    return same


@dataclass
class Forest:
    """Nodes as runs of sorted items, from ``first`` to ``last``; ``parent`` is -1 at the top."""

    depth: np.ndarray
    first: np.ndarray
    last: np.ndarray
    conv_id: np.ndarray
    children: np.ndarray
    parent: np.ndarray
    # The node that each item belongs to at its own depth.
    of_item: np.ndarray


def join_neighbours(depths, shared, conv_ids, children) -> Forest:
    """Join sorted items along their links, deepest first.

    Item i has a node at ``depths[i]`` and shares ``shared[i]`` turns with the
    item before it.  Components are runs, so either end finds its component.
    """
    depth, least, children = list(depths), list(conv_ids), list(children)
    count = len(depth)
    first, last = list(range(count)), list(range(count))
    parent, same_as = [-1] * count, list(range(count))
    top = list(range(count))
    for i in (np.argsort(-np.asarray(shared[1:], dtype=np.int64), kind="stable") + 1).tolist():
        level, left, right = int(shared[i]), top[i - 1], top[i]
        if depth[left] == level:
            joined = left
        elif depth[right] == level:
            joined = right
        else:
            joined = len(depth)
            for values, value in ((depth, level), (least, least[left]), (children, 0), (first, 0), (last, 0), (parent, -1)):
                values.append(value)
            same_as.append(joined)
        below = sum(children[side] if depth[side] == level else 1 for side in (left, right))
        start, end, smallest = first[left], last[right], min(least[left], least[right])
        for side in (left, right):
            if side != joined:
                (same_as if depth[side] == level else parent)[side] = joined
        first[joined], last[joined], least[joined], children[joined] = start, end, smallest, below
        top[start] = top[end] = joined
    # Follow each node to the one that it became part of.
    alias = np.array(same_as, dtype=np.int64)
    while not np.array_equal(alias, alias[alias]):
        alias = alias[alias]
    kept = np.flatnonzero(alias == np.arange(len(alias)))
    number = np.zeros(len(alias) + 1, dtype=np.int64)
    number[kept] = np.arange(len(kept))
    number[-1] = -1
    above = np.array(parent, dtype=np.int64)[kept]
    columns = [np.array(values, dtype=np.int64)[kept] for values in (depth, first, last, least, children)]
    return Forest(*columns, number[np.where(above < 0, len(alias), alias[above])], number[alias[:count]])


def _expand(forest: Forest, nodes, n_convs, leaves, saved, sizes_before) -> dict[str, np.ndarray]:
    """One row per turn of the given nodes, with those between a node and its parent.

    ``n_convs``, ``leaves`` and ``saved`` hold each node's sums over its run, and
    ``sizes_before(node, depth)`` the bytes of its prefix before the turn at ``depth``.
    """
    above = np.where(forest.parent[nodes] < 0, -1, forest.depth[forest.parent[nodes]])
    turns = forest.depth[nodes] - above
    at = np.repeat(np.arange(len(nodes)), turns)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(turns) - turns, turns) + above[at] + 1
    lowest, highest = depth == forest.depth[nodes][at], depth == above[at] + 1
    return {
        "at": at,
        "lowest": lowest,
        "highest": highest,
        "conv_id": forest.conv_id[nodes][at],
        "depth": depth,
        "n_convs": n_convs[at],
        "n_children": np.where(lowest, forest.children[nodes][at], 1),
        "n_leaves": leaves[at],
        "saved_tokens": saved[at] - (n_convs[at] - 1) * sizes_before(nodes[at], depth),
    }


def _pieces(lengths: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a range falls into pieces, and the depth of the open node each piece belongs to.

    Open nodes hold the first or the last item.  Their runs end where the turns
    shared with all items so far, seen from either end, drop.
    """
    count = len(lengths)
    if count == 1:
        return np.array([0]), lengths[:1]
    links = shared[1:]
    from_left = np.minimum.accumulate(links)
    from_right = np.minimum.accumulate(links[::-1])[::-1]
    drops = np.concatenate([[True], links[1:] < from_left[:-1]]) | np.concatenate([links[:-1] < from_right[1:], [True]])
    starts = np.concatenate([[0], np.flatnonzero(drops) + 1])
    depths = np.maximum(shared[starts], np.append(shared[starts[1:]], 0))
    depths[0], depths[-1] = lengths[0], lengths[-1]
    return starts, depths


def _sha256(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _range_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The closed nodes of one sorted range, and its pieces."""
    ids, lengths, shared, sizes = [], [], [], []
    first = last = None
    for batch in batches:
        ids.append(batch["conv_id"].to_numpy())
        sizes.append(batch["sizes"].flatten().to_numpy())
        for turns in batch["turns"].to_pylist():
            shared.append(0 if last is None else common_turns(last, turns))
            lengths.append(len(turns) // DIGEST)
            first, last = turns if first is None else first, turns
    if not lengths:
        return
    part = TaskContext.get().partitionId()
    ids, lengths, shared = np.concatenate(ids), np.array(lengths), np.array(shared)
    sizes, offsets = np.concatenate(sizes), np.cumsum(lengths) - lengths
    total = np.concatenate([[0], np.cumsum(sizes)])

    def before(items, depth):
        return total[offsets[items] + np.maximum(depth - 1, 0)] - total[offsets[items]]

    count = len(ids)
    saved = np.cumsum(before(np.arange(count), shared + 1))
    leaf = np.append(shared[1:] < lengths[:-1], False).astype(np.int64)
    leaves = np.concatenate([[0], np.cumsum(leaf)])
    forest = join_neighbours(lengths, shared, ids, np.zeros(count, dtype=np.int64))
    starts, depths = _pieces(lengths, shared)
    piece = np.searchsorted(starts, np.arange(count), side="right") - 1

    # Closed nodes, with the piece they hang from where their parent is open.
    closed = (forest.first > 0) & (forest.last < count - 1)
    nodes = np.flatnonzero(closed)
    if len(nodes):
        start, end = forest.first[nodes], forest.last[nodes]
        rows = _expand(
            forest, nodes, end - start + 1, leaves[end + 1] - leaves[start], saved[end] - saved[start],
            lambda node, depth: before(forest.first[node], depth),
        )
        parent = forest.parent[nodes]
        own_parent = rows["highest"] & closed[parent][rows["at"]]
        outer = rows["highest"] & ~own_parent
        parents = np.where(rows["highest"], forest.conv_id[parent][rows["at"]], rows["conv_id"])
        copies = np.append((shared[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]), False)
        run_end = np.flatnonzero(~copies)
        stop = run_end[np.searchsorted(run_end, start)] + 1
        ending = lengths[start] == forest.depth[nodes]
        hashes = np.array([_sha256(ids[a:b]) if e else NO_MEMBERS for a, b, e in zip(start, stop, ending, strict=True)])
        node = pa.StructArray.from_arrays(
            [
                pa.array(rows["conv_id"]),
                pa.array(rows["depth"], pa.int32()),
                pa.array(parents, mask=outer),
                *(pa.array(rows[c]) for c in COUNTS),
                pa.array(np.where(rows["lowest"], hashes[rows["at"]], NO_MEMBERS)),
            ],
            names=[name for name, _ in NODE] + ["ends_sha256"],
        )
        yield _forest_rows("node", part, pa.array(piece[start][rows["at"]], pa.int32(), mask=~outer), node=node)

    stops = np.append(starts[1:], count)
    begins = np.isin(np.arange(count), starts)
    child = (begins | (shared == depths[piece])) & (lengths > depths[piece])
    ends = lengths == depths[piece]
    listed, borders = [], []
    for number, (a, b) in enumerate(zip(starts, stops, strict=True)):
        members = ids[a:b][ends[a:b]]
        listed.append([",".join(map(str, members[i : i + IDS_PER_PART])) for i in range(0, len(members), IDS_PER_PART)])
        edge = {0: (first, 0), len(starts) - 1: (last, count - 1)}.get(number)
        borders.append(edge and {"turns": edge[0], "sizes": sizes[offsets[edge[1]] :][: lengths[edge[1]]].tolist()})
    summed = np.diff(np.concatenate([[0], saved[stops - 1]]))
    run = pa.StructArray.from_arrays(
        [
            pa.array(shared[starts], pa.int32()),
            pa.array(depths, pa.int32()),
            pa.array(np.minimum.reduceat(ids, starts)),
            pa.array(stops - starts),
            pa.array(np.add.reduceat(child.astype(np.int64), starts)),
            pa.array(np.add.reduceat(leaf, starts)),
            pa.array(summed),
        ],
        names=[name for name, _ in RUN],
    )
    yield _forest_rows("piece", part, pa.array(range(len(starts)), pa.int32()), run=run, border=borders, ends=listed)


def _forest_rows(kind: str, part: int, piece: pa.Array, **columns) -> pa.RecordBatch:
    count = len(piece)
    arrays = [pa.array([kind] * count), pa.array([part] * count, pa.int32()), piece]
    for field in list(FOREST)[3:]:
        values = columns.get(field.name, [None] * count)
        arrays.append(values if isinstance(values, pa.Array) else pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, names=FOREST.names)


def _join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of all ranges; each row gives a piece's node and the nodes that start there."""
    pieces = [row for batch in batches for row in batch.to_pylist()]
    if not pieces:
        return
    # A piece's prefix is that of the first conversation of its range, or of the last one.
    last_of = {p["part"]: p["border"] for p in pieces if p["border"]}
    borders = [p["border"] if p["piece"] == 0 else last_of[p["part"]] for p in pieces]
    before = [np.concatenate([[0], np.cumsum(b["sizes"], dtype=np.int64)]) for b in borders]
    run = {name: np.array([p["run"][name] for p in pieces], dtype=np.int64) for name in pieces[0]["run"]}
    for i, piece in enumerate(pieces):
        if piece["piece"] == 0 and i:
            run["shared"][i] = common_turns(last_of[pieces[i - 1]["part"]]["turns"], piece["border"]["turns"])
            run["saved_tokens"][i] = before[i][run["shared"][i]]
        # Whether the last conversation of a range has a successor that continues it.
        if i + 1 == len(pieces) or pieces[i + 1]["piece"] == 0:
            length = len(last_of[piece["part"]]["turns"]) // DIGEST
            following = -1 if i + 1 == len(pieces) else common_turns(last_of[piece["part"]]["turns"], pieces[i + 1]["border"]["turns"])
            run["n_leaves"][i] = following < length
    forest = join_neighbours(run["depth"], run["shared"], run["conv_id"], run["n_children"])
    nodes = np.arange(len(forest.depth))
    start, end = forest.first, forest.last

    def summed(name):
        total = np.concatenate([[0], np.cumsum(run[name])])
        return total[end + 1] - total[start]

    # Bytes shared with the item before a run's first one don't count within the run.
    lead = np.array([before[s][run["shared"][s]] for s in start])
    rows = _expand(
        forest, nodes, summed("n_convs"), summed("n_leaves"), summed("saved_tokens") - lead,
        lambda node, depth: np.array([before[start[n]][max(d - 1, 0)] for n, d in zip(node, depth, strict=True)]),
    )
    above = np.where(rows["highest"], forest.conv_id[forest.parent[rows["at"]]], rows["conv_id"])
    rows["parent_conv_id"] = pa.array(above, mask=rows["depth"] == 0)
    found = pa.table({name: rows[name] for name, _ in NODE}).to_pylist()
    starting: dict[int, list] = {}
    for node, row in zip(rows["at"], found, strict=True):
        starting.setdefault(int(start[node]), []).append(row)
    out = [
        {"part": p["part"], "piece": p["piece"], "conv_id": int(forest.conv_id[n]), "depth": int(forest.depth[n]), "nodes": starting.get(i)}
        for i, (p, n) in enumerate(zip(pieces, forest.of_item, strict=True))
    ]
    yield pa.RecordBatch.from_pylist(out, schema=JOINED)


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv_id, depth, ends_sha256`` from the sorted lists of each node's members, one at a time."""
    node, digest, done = None, None, []
    for batch in batches:
        for conv_id, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
            if (conv_id, depth) != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node is not None:
        done.append((*node, digest.hexdigest()))
    columns = zip(*done, strict=True) if done else ([], [], [])
    types = (pa.int64(), pa.int32(), pa.string())
    arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", "depth", "ends_sha256"])


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``, the empty one included.

    ``turns`` holds one turn per row; ``conversations`` may list the ids of all
    conversations, so that those without turns count too.  Output: ``conv_id`` (the smallest one that starts with the prefix),
    ``depth`` (turns of the prefix), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text that need not be
    processed again when each prefix at or below is processed once) and ``ends_sha256`` (SHA-256 of
    the ids, ascending and joined by commas, of conversations that end there).

    Ids are whole numbers; rows without one are left out.  A null role or text
    counts as empty, a null turn comes first, and turns of equal number are
    ordered by their digests.  Each repeated row is a turn of its own.  Without
    conversations there are no rows.  One conversation's digests must fit in a task.
    """
    spark = turns.sparkSession
    ordered = turn_sequences(turns, conversations, conv_id, turn, role, text)
    ordered = ordered.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    folder = scratch_dir(spark, "prefix-trie")
    schema = from_arrow_schema(FOREST)
    map_batches(ordered, _range_forest, schema).write.partitionBy("kind").parquet(folder)
    forest = spark.read.schema(schema).parquet(folder)
    pieces = forest.where("kind = 'piece'")
    summaries = pieces.select("part", "piece", "run", "border").repartition(1).sortWithinPartitions("part", "piece")
    joined = materialize(map_batches(summaries, _join_ranges, from_arrow_schema(JOINED)))

    members = pieces.select("part", "piece", F.posexplode("ends").alias("at", "ids"))
    members = join_by_size(members, joined.select("part", "piece", "conv_id", "depth"), ["part", "piece"])
    members = members.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part", "piece", "at")
    hashes = map_batches(members.select("conv_id", "depth", "ids"), _hash_members, "conv_id bigint, depth int, ends_sha256 string")
    across = joined.select(F.inline("nodes")).join(hashes, ["conv_id", "depth"], "left")
    across = across.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)))

    parents = joined.select("part", "piece", F.col("conv_id").alias("outer_id"))
    within = join_by_size(forest.where("kind = 'node'").select("part", "piece", "node"), parents, ["part", "piece"], "left")
    within = within.select("node.*", "outer_id").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "outer_id"))
    return within.drop("outer_id").unionByName(across)

