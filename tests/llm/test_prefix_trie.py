"""The prefix trie against one built with plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidemark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _brute_force(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    out = []
    for prefix, ids in members.items():
        ends = sorted(c for c in ids if len(conversations[c]) == len(prefix))
        children = [q for q in below[prefix] if len(q) == len(prefix) + 1]
        leaves = [q for q in below[prefix] if len(below[q]) == 1]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[prefix] if q)
        parent = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        out.append((min(ids), len(prefix), parent, len(ids), len(children), len(leaves), saved, digest))
    return sorted(out, key=lambda r: r[:2])


def _trie(spark, conversations):
    """Turns here are made up: short texts that repeat often, so that prefixes branch everywhere."""
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    return sorted((tuple(r) for r in found.select(*COLUMNS).collect()), key=lambda r: r[:2])


@pytest.fixture(params=["true", "false"])
def ranges(spark, request):
    """Sorted tables in one range or in several."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("texts,longest,count", [("a", 5, 60), ("aé", 6, 120), ("abcdefgh", 4, 90), ("ab", 14, 9), ("a", 0, 30)])
def test_trie_equals_brute_force(spark, ranges, texts, longest, count):
    pick = random.Random(f"{texts}{longest}")
    conversations = {
        i * 7: [(pick.choice(["user", "bot"]) if texts == "ab" else "user", pick.choice(texts) * 3) for _ in range(pick.randint(0, longest))]
        for i in range(count)
    }
    assert _trie(spark, conversations) == _brute_force(conversations)


def test_long_conversation_and_many_copies(spark, ranges):
    long = [("user", str(i)) for i in range(300)]
    conversations = {i: long[: 100 * (i % 3 + 1)] for i in range(40)} | {i: [("user", "x")] for i in range(50, 5050)}
    found, expected = _trie(spark, conversations), _brute_force(conversations)
    assert found == expected


def test_odd_rows(spark):
    """Nulls count as empty and first, ids that are null are left out, other columns are ignored."""
    rows = [(1, None, None, None), (1, 2, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "z")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "2 as part", "'x' as turns")
    turns = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]}
    found = sorted((tuple(r) for r in prefix_trie(df).select(*COLUMNS).collect()), key=lambda r: r[:2])
    assert found == _brute_force(turns)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
