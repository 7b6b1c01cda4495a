"""The prefix tree against a plain dictionary of prefixes. All turns are made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlake.llm import conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node string"


def _plain(turns, ids):
    own = {i: [] for i in ids} | {t[0]: [] for t in turns}
    for t in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] is not None, t[3] or "")):
        own[t[0]].append((t[2] or "", t[3] or ""))
    members = {}
    for i, seq in own.items():
        for d in range(len(seq) + 1):
            members.setdefault(tuple(seq[:d]), []).append(i)
    rows = []
    for key, who in members.items():
        below = [k for k in members if k[:len(key)] == key]
        rows.append((min(who), len(key), min(members[key[:-1]]) if key else None, len(who), sum(len(k) == len(key) + 1 for k in below),
                     sum(not any(len(x) == len(k) + 1 and x[:-1] == k for x in members) for k in below),
                     sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k),
                     hashlib.sha256(",".join(str(i) for i in sorted(who) if len(own[i]) == len(key)).encode()).hexdigest()))
    return sorted(rows, key=str)


def _tree(spark, turns, ids, component):
    nodes, ends = conversations.prefix_tree(spark.createDataFrame(turns, SCHEMA).repartition(4), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"), component)
    out = nodes.join(conversations.id_digests(ends), "node", "left").drop("node").fillna(hashlib.sha256(b"").hexdigest(), "ends_sha256")
    return sorted(map(tuple, out.collect()), key=str)


@pytest.mark.parametrize("component", [2, 7, 1 << 16])
def test_prefix_tree(spark, component):
    rng = random.Random(component)
    turns = []
    for i in range(60):
        for t in range(rng.choice([1, 2, 3, 5, 12])):
            turns.append((i, t, rng.choice(["user", None]), rng.choice(["hi", "hi there", None, ""]) if t < 4 else f"so {i % 7}", "d", "n"))
    turns += [(70, t, "user", "long talk", "d", "n") for t in range(90)] + [(71, t, "user", "long talk", "d", "n") for t in range(70)]
    turns += [turns[0], (3, None, "user", "first", "d", "n"), (200, None, None, None, None, None)]
    ids = [0, 1, 90, 91]
    assert _tree(spark, turns, ids, component) == _plain(turns, ids)


def test_without_turns(spark):
    assert _tree(spark, [], [], 5) == []
    assert _tree(spark, [], [4, 2], 5) == _plain([], [4, 2])


def test_subtree_sums():
    rng = random.Random(1)
    for n in (1, 2, 30, 300):
        parents = [-1, *(rng.randrange(-1, i) if rng.random() < 0.5 else i - 1 for i in range(1, n))]
        values = [(rng.randrange(9), 1) for _ in range(n)]
        want = [list(v) for v in values]
        for i in range(n - 1, 0, -1):
            if parents[i] >= 0:
                want[parents[i]] = [a + b for a, b in zip(want[parents[i]], want[i], strict=True)]
        assert conversations.subtree_sums(parents, values) == [tuple(w) for w in want]
