"""Conversation repair, the conversation trie and the vector search on small rows that are made up here, against brute force."""

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinedex.llm import conversation_repair, nearest_neighbours, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


# ------------------------------------------------------------------ repair

STEPS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def _cheapest(turns, start=0, ends=(0, 3)):
    """(cost, audit) by taking edit strings in the order of (cost, audit): the first to arrive is the best."""
    queue, seen = [(0, "", 0, start)], set()
    while queue:
        cost, audit, at, state = heapq.heappop(queue)
        if at == len(turns) and state in ends:
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        steps = [("I", 2, 0, after) for role, after in STEPS[state].items() if role != "s"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append(("D", 3, 1, state))
            if fault < 2:
                steps += [("R", 2 + fault, 1, after) for new, after in STEPS[state].items() if new != "s"]
                steps += [("K", fault, 1, STEPS[state][role])] if role in STEPS[state] else []
        for edit, more, taken, after in steps:
            heapq.heappush(queue, (cost + more, audit + edit, at + taken, after))


def test_search_finds_the_cheapest_edits():
    rng = random.Random(3)
    for size in range(11):
        for _ in range(40):
            turns = tuple((rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(size))
            for start, ends in ((0, (0, 3)), (2, (2,)), (0, (1,)), (3, (3,))):
                assert conversation_repair.cheapest_edits(turns, start, ends) == _cheapest(turns, start, ends)


def _expected_repair(rows):
    """The result for one conversation, worked out plainly from rows (turn, role, text)."""
    order = lambda v: (v is not None, v)
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (order(r[0]), r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\x0b\x0c\r")
        faults.append(2 if not kept else 3 if (role, text) in seen else int(kept[-1] not in ".!?"))
        seen.add((role, text))
    cost, audit = _cheapest([(role[:1], fault) for (_, role, _), fault in zip(rows, faults)])
    lines, rest, state = [], iter(rows), 0
    for edit in audit:
        _, role, text = next(rest) if edit != "I" else (None, "", "")
        if edit != "D":
            initial = role[:1] if edit == "K" else next(r for r in STEPS[state] if r != "s")
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[initial]}:{text}")
            state = STEPS[state][initial]
    numbers = {t for t, _, _ in rows if t is not None}
    roles = [role[:1] for _, role, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(2), faults.count(3), faults.count(1),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversation_repair(spark):
    rng, made_up = random.Random(4), {}
    for conv_id in range(60):
        size = rng.choice([1, 2, 5, 8, 13, 40])  # more than a segment, too
        made_up[conv_id] = [(rng.choice([i, i, i, i + 3, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                             rng.choice([f"Text {i}.", f"Text {i}!\n", f"cut {i}", "Again.", "", " \t", None, "é" * 5000 + "."]))
                            for i in range(size)]
    made_up[100] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(400)]
    made_up[None] = [(0, "user", "Whose?"), (0, "user", "Whose?")]
    rows = [(c, *turn, "x") for c, turns in made_up.items() for turn in turns]
    frame = spark.createDataFrame(rows, TURNS + ", audit string").repartition(5)  # a further column with a result's name
    ids = spark.createDataFrame([(5,), (5,), (777,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.repair(frame, ids).collect()}
    assert got.keys() == made_up.keys() | {777}
    for conv_id, turns in made_up.items():
        assert got[conv_id] == _expected_repair(turns), conv_id
    assert got[777] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversation_repair.repair(frame.limit(0)).count() == 0


# ------------------------------------------------------------------ trie

def _expected_trie(conversations):
    """Nodes by brute force: conversations {id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: sum(len(n) == len(node) + 1 and n[:-1] == node for n in members) for node in members}
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
                    sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shards", [1, 7])
def test_conversation_trie(spark, shards):
    rng, made_up = random.Random(6), {}
    for conv_id in range(150):
        made_up[conv_id] = [(rng.choice(["user", ""]), rng.choice(["Hi", "é", ""])) for _ in range(rng.randrange(5))]
    for conv_id in range(200, 300):  # many copies, spread over shards
        made_up[conv_id] = [("user", "Hi"), ("assistant", "Yes 👍"), ("user", "More")]
    rows = [(c, i, role or None, text or None, 0) for c, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "left out", 0))
    frame = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in made_up], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = [tuple(r) for r in prefix_trie.prefix_trie(frame, ids).collect()]
        assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(got, key=repr) == sorted(_expected_trie(made_up), key=repr)


# ------------------------------------------------------------------ vectors

def test_nearest_neighbours(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 20)) * rng.uniform(0.2, 3, (3000, 1))
    vectors[500:900] = vectors[500]  # a large group of copies
    vectors[900:1000] = vectors[500] + rng.normal(size=(100, 20)) / 100
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(10000, None, "x"), (10100, [], "x"), (10200, [0.0] * 20, "x"), (10300, [1.0, None], "x"), (10400, [float("nan")] * 20, "x"),
           (10500, [float("inf")] * 20, "x"), (None, [1.0] * 20, "x")]
    frame = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>, score string").repartition(4)
    found = {}
    for r in nearest_neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["score"], r["vec_id"]))
    assert found.keys() == set(range(0, 3000, 50))
    right = 0
    for query, hits in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        exact = np.lexsort((np.arange(3000), distance))[:10]
        assert sorted(hits) == [(i + 1, *rest) for i, rest in enumerate(sorted((s, v) for _, s, v in hits))]
        assert all(v != query and abs(s - distance[v]) < 1e-12 for _, s, v in hits) and len(hits) == 10
        right += len({v for _, _, v in hits} & set(exact.tolist()))
    assert right >= 0.9 * 10 * len(found)
    assert [v for _, _, v in sorted(found[600])] == list(range(500, 510))  # ties go to smaller ids


def test_nearest_neighbours_of_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 0.0), (0, 2, 2, pytest.approx(2 ** 0.5))]
    assert nearest_neighbours.nearest(few.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours.nearest(few, F.lit(False)).count() == 0
