"""Conversation repair and prefix trie, on turns made up here, against brute force."""

import heapq
import itertools
import random
from collections import defaultdict

import pytest

from hydrolens.llm import conversation_repair as cr
from hydrolens.llm import conversation_trie as ct

TURNS = "conv_id long, turn long, role string, text string, cost int, place string"  # the last two clash with names of results
SPACE = " \t\n\v\f\r"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)


def grouped(rows):
    out = defaultdict(list)
    for c, turn, role, text in rows:
        out[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [r[2:] for r in sorted(own)] for c, own in out.items()}


def cheapest(turns):
    """Least cost, first edits in the alphabet and repaired turns, by trying paths in order of cost."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(out), faults
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", at, due[0], (*out, (due, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] in ("", "truncated"):
                extra = 3 if faults[at] else 0
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, due[0], (*out, (due, text))))
                if role[:1] == due[0] or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*out, (role, text))))


def test_repairs_match_brute_force(spark):
    rng = random.Random(5)
    texts = ["Rain fell.", "Did it?", "The river ro", " \t", "", None, "Yes! "]
    rows = [
        (c if c else None, rng.choice([None, *range(12)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]), rng.choice(texts))
        for c in range(60) for _ in range(rng.randrange(1, 9))
    ]
    report, repaired = cr.repair_conversations(frame(spark, rows))
    found = {r.conv_id: r for r in report.collect()}
    turns = defaultdict(list)
    for r in repaired.orderBy("place").collect():
        turns[r.conv_id].append((r.role, r.text))
    for c, own in grouped(rows).items():
        cost, audit, out, faults = cheapest(own)
        assert (found[c].cost, found[c].audit, turns[c]) == (cost, audit, out)
        assert [found[c][k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        known = {r[1] for r in rows if r[0] == c and r[1] is not None}
        assert found[c].gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert found[c].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))
    assert len(found) == 60


def test_long_conversation_is_repaired_whole(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(10_000) if i != 5000]
    report, repaired = cr.repair_conversations(frame(spark, rows))
    r = report.first()
    assert (r.gaps, r.illegal, r.cost, len(r.audit)) == (1, 1, 3, 10_000) and repaired.count() == 10_000


def test_empty_tables(spark):
    none = frame(spark, [])
    assert [df.count() for df in (*cr.repair_conversations(none), *ct.prefix_trie(none))] == [0, 0, 0, 0]


@pytest.mark.parametrize("shape", ["chain", "comb", "star", "random"])
def test_subtree_totals_match_brute_force(spark, shape):
    rng, n = random.Random(3), 150
    above = {
        "chain": [None, *range(n - 1)],
        "comb": [None, *(i - 1 if i % 2 else max(i - 2, 0) for i in range(1, n))],
        "star": [None] + [0] * (n - 1),
        "random": [None, None] + [rng.randrange(i) for i in range(2, n)],
    }[shape]
    rows = [(i, p, rng.randrange(9), 1) for i, p in enumerate(above)]
    totals = ct.subtree_totals(spark.createDataFrame(rows, "node long, parent long, v long, w long"), ["v", "w"]).collect()
    want = [[v, w] for _, _, v, w in rows]
    for i in range(n - 1, 0, -1):
        if above[i] is not None:
            want[above[i]] = [a + b for a, b in zip(want[above[i]], want[i])]
    assert sorted(map(tuple, totals)) == [(i, *w) for i, w in enumerate(want)]


def test_trie_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["flood", "é", None])) for c in range(40) for t in range(rng.randrange(6))]
    rows += [(None, 0, "user", "flood"), (99, None, "user", "é"), (99, 0, "user", "flood")]
    ids = spark.createDataFrame([(c,) for c in range(40)], "conv_id long")  # some have no turns
    trie, ends = ct.prefix_trie(frame(spark, rows), ids)
    members = defaultdict(list)
    turns = {c: [] for c in range(40)} | grouped(r for r in rows if r[0] is not None)
    for c, own in sorted(turns.items()):
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    want = set()
    for node, own in members.items():
        under = [m for m in members if m[: len(node)] == node]
        children = [m for m in under if len(m) == len(node) + 1]
        leaves = [m for m in under if not any(k[:-1] == m for k in under if k)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in under if m)
        want.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved))
    found = trie.drop("key").collect()
    assert set(map(tuple, found)) == want and len(found) == len(want)
    assert ends.count() == 41 and ends.join(trie, "key", "left_anti").isEmpty()
