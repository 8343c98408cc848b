"""Repair of broken conversations at the least cost, by an auction over the lattice of edits.

A whole conversation is an optional system turn and then pairs of user and assistant turns. Blank,
repeated and cut-off turns and wrong roles are mended by keeping, re-labelling, deleting or adding
turns, each at a whole-number price. The cheapest mending is a shortest path through a lattice whose
nodes are the turns done so far and the role that came last.

The path is found by an auction: every node has a price, a path grows from its end over arcs that
pay exactly their node's price, and where none does, the price rises and the path shrinks by a node.
Once a path arrives, the prices of its nodes are their true distances to the end, so later paths stop
there. The arcs that then pay exactly are all cheapest repairs, of which the first in the alphabet is
taken.

Only one letter per turn matters for the path. Long conversations are dealt over many tasks until
they are down to those letters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.session import stored

DELETE, INSERT, RELABEL, CUT_OFF = 4, 3, 3, 3
#: Up to 2 to the power of this many turns are joined to one string before a conversation's strings meet.
RUN_BITS = 12
#: A turn's letter: place of its role's initial here, plus 4 times the place of its fault.
ROLES = "sua"
FAULTS = ("", "blank", "duplicate", "truncated")
LETTERS = "ABCDEFGHIJKLMNOP"
LEGAL = {(0, 1), (1, 2), (2, 1)}
_SPACE = r" \t\n\u000B\u000C\r"

# What the last role was: none, system, user or assistant. An added turn always has the role due next.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)


def _arcs(turns: list[tuple[int, int]], node: int) -> list[tuple[str, int, int]]:
    """Edits possible at a node, as letter, cost and next node, in alphabetical order."""
    at, last = divmod(node, 4)
    due = _ASSISTANT if last == _USER else _USER
    added = ("I", INSERT, 4 * at + due)
    if at == len(turns):
        return [added] if last in (_SYSTEM, _USER) else [("", 0, node // 4 * 4 + 4), added]
    role, fault = turns[at]
    arcs = [("D", DELETE, node + 4), added]
    if fault in (0, 3):
        extra = CUT_OFF if fault else 0
        kept = (_SYSTEM, _USER, _ASSISTANT, None)[role]
        if kept == due or (kept == _SYSTEM and last == _NONE):
            arcs.append(("K", extra, 4 * at + 4 + kept))
        arcs.append(("R", RELABEL + extra, 4 * at + 4 + due))
    return arcs


@lru_cache(maxsize=20_000)
def cheapest_edits(shape: str) -> tuple[int, str, tuple[str, ...]]:
    """Least cost, the letters of its edits, and the role each edit sets (empty: none) for a conversation's letters."""
    turns = [(code % 4, code // 4) for code in map(LETTERS.index, shape)]
    end = 4 * len(turns) + 4
    price, known = [0] * (end + 1), bytearray(end + 1)
    known[end] = 1
    for origin in range(end - 1, -1, -1):
        path = [origin]
        while not known[path[-1]]:
            node = path[-1]
            least, ahead = min((cost + price[to], to) for _, cost, to in _arcs(turns, node))
            if price[node] == least:
                path.append(ahead)
            else:
                price[node] = least
                if len(path) > 1:
                    path.pop()
        for node in path:
            known[node] = 1
    node, audit, roles = 0, [], []
    while node != end:
        letter, _, to = next(arc for arc in _arcs(turns, node) if price[node] == arc[1] + price[arc[2]])
        if letter:
            audit.append(letter)
            roles.append(("user" if to % 4 == _USER else "assistant") if letter in "IR" else "")
        node = to
    return price[0], "".join(audit), tuple(roles)


def _turn_letter(repeated: bool) -> Column:
    """One letter for the role and the first fault of a turn."""
    fault = f"""CASE WHEN body = '' THEN 1 WHEN {str(repeated).lower()} THEN 2
        WHEN right(body, 1) NOT IN ('.', '!', '?') THEN 3 ELSE 0 END"""
    role = f"CASE WHEN role = '' THEN 3 ELSE pmod(instr('{ROLES}', left(role, 1)) + 3, 4) END"
    return F.expr(f"substr('{LETTERS}', {role} + 4 * {fault} + 1, 1)")


def _ordered(turns: DataFrame) -> DataFrame:
    """Every turn with ``at``, which ascends in each conversation's order. Long conversations are spread by turn."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn")]
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
    return stored(spread.withColumn("at", F.monotonically_increasing_id()), "turns")


_RESULT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits array<struct<at long, letter string, role string>>"
)


def _repaired(runs: pd.Series) -> pd.DataFrame:
    """Faults and cheapest edits of conversations given as runs of neighbouring turns: first ``at`` and letters."""
    out = []
    for own in runs:
        shape = "".join(run["letters"] for run in own)
        codes = np.array([LETTERS.index(c) for c in shape])
        role, fault = codes % 4, codes // 4
        cost, audit, roles = cheapest_edits(shape)
        places = np.concatenate([run["first"] + np.arange(len(run["letters"])) for run in own]).tolist()
        rows = iter(places)
        edits = [{"at": None if letter == "I" else next(rows), "letter": letter, "role": new} for letter, new in zip(audit, roles)]
        illegal = sum(pair not in LEGAL for pair in zip(role.tolist(), role[1:].tolist()))
        out.append((*(int((fault == k).sum()) for k in (1, 2, 3)), illegal, cost, audit, edits))
    return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The first
    result has, per ``conv_id``: ``gaps`` in the turn numbers, turns that are ``blank``, ``duplicate``
    or ``truncated`` (each counted under the first that holds), ``illegal`` neighbours of roles, and
    ``cost`` and ``audit`` of the repair, a letter per edit: Delete, Insert, Keep, Relabel. The second
    has ``conv_id``, ``place`` (ascending in each conversation), ``role`` and ``text``.

    Turns are ordered by number, null first; equal numbers by role and text. A null role or text is
    empty, a null ``conv_id`` is a conversation like any other, and an empty table gives no rows.
    """
    rows = _ordered(turns)
    body = F.expr(f"rtrim('{_SPACE}', text)")
    slim = rows.withColumn("body", body).select(
        "conv_id", "at", F.xxhash64("conv_id", "role").alias("speaker"), F.md5("text").alias("digest"),
        _turn_letter(False).alias("letter"), _turn_letter(True).alias("again"))
    first = slim.groupBy("speaker", "digest").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    lettered = slim.join(first, ["speaker", "digest"], "left").select(
        "conv_id", "at", F.when(F.col("at") > F.col("first"), F.col("again")).otherwise(F.col("letter")).alias("letter"))

    # neighbouring turns have neighbouring numbers, so a run is its first number and its letters
    part = F.shiftright("at", RUN_BITS)
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda t: t["letter"]), "")
    runs = lettered.groupBy("conv_id", part.alias("part")).agg(F.min("at").alias("first"), letters.alias("letters"))
    whole = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "letters"))).alias("runs"))
    solved = stored(whole.select("conv_id", F.pandas_udf(_repaired, _RESULT)("runs").alias("r")).select("conv_id", "r.*"), "repairs")

    numbers = rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = solved.drop("edits").join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = solved.select("conv_id", F.posexplode("edits").alias("place", "e")).select("conv_id", "place", "e.*").where("letter != 'D'")
    old = rows.select("at", F.col("role").alias("old"), "text")
    kept = edits.where("letter != 'I'").join(old, "at").select(
        "conv_id", "place", F.when(F.col("letter") == "K", F.col("old")).otherwise(F.col("role")).alias("role"), "text")
    added = edits.where("letter = 'I'").select("conv_id", "place", "role", F.lit("").alias("text"))
    return report, kept.unionByName(added)
