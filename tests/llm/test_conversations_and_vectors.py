"""Conversation repair, prefix tries and embedding links against brute-force versions, on rows made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fimforge.llm import conversation_repair, embedding_links, prefix_trie
from fimforge.llm.jobs import conversation_repairs

TURNS = "conv_id long, turn long, role string, text string, digest string, path int"


def made_up_conversations(rng, count, length):
    """Made-up turns with nulls, blanks, repeats, missing ends and roles in any order."""
    rows = []
    for conv in range(count):
        for turn in range(rng.randint(1, length)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", None, ""])
            text = rng.choice(["Yes.", "No!", "Why?", "cut off", "", " \n", None, f"{turn}."])
            rows.append((conv, turn * 2 if rng.random() < .1 else turn, role, text, "x", 1))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, TURNS).repartition(3)


def by_turn(rows):
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        role, text = role or "", text or ""
        digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()
        found[conv].append((turn is not None, turn or 0, role, digest, text))
    return {conv: [(t if known else None, r, x) for known, t, r, _, x in sorted(turns)] for conv, turns in found.items()}


def brute_repair(turns):
    """The cheapest audit by trying every edit at every place, with whole audits compared."""
    follows = {"": "u", "s": "u", "a": "u", "u": "a"}
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                      "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {"": (0, "")}
    for (_, role, _), fault in zip(turns, faults):
        for _ in range(3):  # insertions before the turn
            for last, (cost, audit) in list(best.items()):
                new = follows[last]
                best[new] = min(best.get(new, (10**9, "")), (cost + 2, audit + "I"))
        after = {}
        for last, (cost, audit) in best.items():
            ways = [(last, cost + 3, audit + "D")]
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                ways.append((follows[last], cost + 2 + extra, audit + "R"))
                if role[:1] == follows[last] or (role[:1] == "s" and last == ""):
                    ways.append((role[:1], cost + extra, audit + "K"))
            for new, *way in ways:
                after[new] = min(after.get(new, (10**9, "")), tuple(way))
        best = after
    ends = [(cost + 2 * len(rest), audit + rest) for last, rest in (("", ""), ("a", ""), ("u", "I"), ("s", "II"))
            if last in best for cost, audit in [best[last]]]
    cost, audit = min(ends)
    lines, at, last = [], 0, ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else turns[at]
        at += edit != "I"
        if edit == "D":
            continue
        last = role[:1] if edit == "K" else follows[last]
        lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [role[:1] for _, role, _ in turns]
    return dict(gaps=max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                illegal=sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                cost=cost, audit=audit, repaired_sha256=hashlib.sha256("\n".join(lines).encode()).hexdigest(),
                **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")})


@pytest.mark.parametrize("block", [256, 3])
def test_repairs_equal_brute_force(spark, block, monkeypatch):
    rows = made_up_conversations(random.Random(5), 60, 9)
    rows += [(1000, None, "user", "Null turn.", "", 0), (1000, None, None, None, "", 0)]
    rows += [(2000, t, random.Random(t).choice(["user", "assistant", "system"]), f"{t % 150}.", "", 0) for t in range(600)]
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    turns = frame(spark, rows)
    ids = spark.createDataFrame([(k,) for k in [*range(60), 1000, 2000, 3000]], "conv_id long")
    found = {r.conv_id: r.asDict() for r in conversation_repairs(turns, ids).collect()}
    wanted = {conv: brute_repair(own) for conv, own in by_turn(rows).items()}
    wanted[3000] = dict(gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="",
                        repaired_sha256=hashlib.sha256(b"").hexdigest())
    assert found.keys() == wanted.keys()
    for conv, row in wanted.items():
        assert {name: found[conv][name] for name in row} == row, conv


def test_repairs_of_no_turns(spark):
    assert conversation_repair.plan_repairs(frame(spark, [])).count() == 0


def brute_trie(rows, ids):
    turns = {conv: [(role, text) for _, role, text in own] for conv, own in by_turn(rows).items()}
    members = defaultdict(list)
    for conv in sorted({*ids, *turns}):
        own = tuple(turns.get(conv, []))
        for depth in range(len(own) + 1):
            members[own[:depth]].append((conv, len(own)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (not children[node], (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        totals[node] = tuple(map(sum, zip(own, *(totals[child] for child in children[node]))))
    return sorted((members[node][0][0], len(node), members[node[:-1]][0][0] if node else -1, len(members[node]),
                   len(children[node]), *totals[node],
                   hashlib.sha256(",".join(str(c) for c, n in members[node] if n == len(node)).encode()).hexdigest())
                  for node in members)


def test_trie_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(c, t, r, x, "", 0) for c in range(150) for t, (r, x) in enumerate(
        (rng.choice(["user", "assistant", None]), rng.choice(["a", "é", None])) for _ in range(rng.randint(1, 7)))]
    rows += [(900 + c, t, "user", f"{t}", "", 0) for c in range(3) for t in range(200 - 60 * c)]  # a long chain
    rows += [(950, None, "user", "x", "", 0), (950, None, "user", "x", "", 0)]
    ids = [5, 990, 991]
    found = prefix_trie.prefix_trie(frame(spark, rows), spark.createDataFrame([(k,) for k in ids], "conv_id long"))
    assert sorted(tuple(r) for r in found.fillna(-1).collect()) == brute_trie(rows, ids)


def test_trie_of_no_conversations(spark):
    assert prefix_trie.prefix_trie(frame(spark, [])).count() == 0


@pytest.mark.parametrize("block", [1024, 16])
def test_embedding_links_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 24))
    vectors = [*base, *(base[k % 7] + rng.standard_normal(24) * rng.choice([.1, .3, .6]) for k in range(200))]
    vectors += [base[0]] * 5 + [base[1] * 3]
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows = [(3 * k, v, "x") for k, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, end string").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.embedding_groups(df).collect()}
    units = np.array(vectors, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= .9
    np.fill_diagonal(near, False)
    groups = list(range(len(vectors)))
    for a, b in zip(*np.nonzero(near)):
        low, high = sorted((groups[a], groups[b]))
        groups = [low if g == high else g for g in groups]
    last = 3 * (len(rows) - 2)
    links = sum(found[3 * k][0] for k in range(len(vectors)))
    assert near.sum() * .97 <= links <= near.sum()
    assert all(found[3 * k][0] <= near[k].sum() for k in range(len(vectors)))
    assert [found[3 * k][1] for k in range(len(vectors))] == [3 * g for g in groups]
    assert {k: v for k, v in found.items() if k >= 3 * len(vectors)} == {
        3 * (len(vectors) + k): (0, 3 * (len(vectors) + k), True) for k in range(6)} | {
        last: (1, last, True), last + 3: (1, last, False)}


def test_embedding_links_of_no_vectors(spark):
    assert embedding_links.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
