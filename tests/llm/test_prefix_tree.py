"""The tree of shared beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from fleetlens.llm.prefix_trie import prefix_tree, share_beginnings, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string, owner long, depth string"


def turns_of(rows):
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        found[c].append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: [t[1:] for t in sorted(turns)] for c, turns in found.items()}


def rebuilt(turns):
    out = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = turns.get(c - c % 100, [])[:h] + own[h:]
    return out


def tree_of(turns):
    """Nodes by beginning, with figures worked out one node at a time."""
    members = defaultdict(list)
    for c, own in turns.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    figures = {}
    for path in sorted(members, key=len, reverse=True):
        below = [figures[child] for child in children[path]]
        ends = ",".join(str(c) for c in sorted(members[path]) if len(turns[c]) == len(path))
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        figures[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                         sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(figures.values(), key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up chat turns: common beginnings, one conversation repeated very often, null and repeated rows, a long one."""
    rng = random.Random(3)
    out = []
    for c in [*range(0, 330), 1000, 1007]:
        if c % 3 == 0:
            out += [(c, t, "user", "same" + "é" * t) for t in range(3)]
            continue
        for t in range(rng.randrange(1, 8)):
            out.append((c, rng.choice([t, t, t, None]), rng.choice(["user", "user", None]), rng.choice(["a", "bb", "ccc", "", None])))
    out += [(500, t, "user", f"turn {t % 3}") for t in range(100)] + [(501, t, "user", f"turn {t % 3}") for t in range(90)]
    return [(*r, 1, "x") for r in out + out[:9]]


def test_tree_equals_one_built_turn_by_turn(spark, rows):
    lists = share_beginnings(turn_lists(spark.createDataFrame(rows, SCHEMA)))
    want = tree_of(rebuilt(turns_of(rows)))
    for partitions in ("1", "7", "40"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = sorted((tuple(r) for r in prefix_tree(lists).collect()), key=str)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert got == want


def test_conversations_without_turns_and_empty_tables(spark):
    lists = share_beginnings(turn_lists(spark.createDataFrame([(c, 0, "user", "made up", 1, "x") for c in (1, 3, 4)], SCHEMA)))
    assert {len(r["turns"]) for r in lists.collect()} <= {0, 1}
    assert [r["n_convs"] for r in prefix_tree(lists).where("depth = 0").collect()] == [3]
    assert prefix_tree(share_beginnings(turn_lists(spark.createDataFrame([], SCHEMA)))).count() == 0
