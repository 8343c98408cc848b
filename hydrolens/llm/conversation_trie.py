"""Prefix trie of conversations: which openings they share, and what sharing them would save.

Every distinct sequence of first turns is a node. Counts over whole subtrees come from parallel tree
contraction: each round rakes off the leaves, which hand their totals to their parents, and then
compresses chains by splicing out nodes with one child. A tree of any shape, also one long chain, is
gone after a number of rounds that grows with the logarithm of its size. Spliced nodes note what they
have on top of their child, and are filled in again in reverse order.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.session import stored


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the subtree under it, itself included.

    ``tree`` has a unique long ``node``, its ``parent`` (null for a root) and the values, which are
    longs. Several trees may stand side by side. Every round joins on unique nodes only, so a parent
    of very many children is no hot key: its children's sums are added up before they are shuffled.
    """
    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("kids"), F.expr("bit_xor(node)").alias("kid"))
    state = stored(
        tree.join(kids, F.col("node") == F.col("of"), "left").select(
            "node", "parent", F.coalesce("kids", F.lit(0)).alias("kids"), F.coalesce("kid", F.lit(0)).alias("kid"),
            *values, *(F.lit(0).cast("long").alias(f"{v}_above") for v in values)),  # spliced out between node and parent
        "tree")
    known, spliced = [], []
    while not state.isEmpty():
        leaves = state.where("kids = 0")
        known.append(leaves.select("node", *values))
        gifts = leaves.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(
            F.count("*").alias("gone"), F.expr("bit_xor(node)").alias("who"), *(F.sum(F.col(v) + F.col(f"{v}_above")).alias(f"{v}_in") for v in values))
        state = stored(
            state.where("kids > 0").join(gifts, F.col("node") == F.col("of"), "left").select(
                "node", "parent", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
                F.col("kid").bitwiseXOR(F.coalesce("who", F.lit(0))).alias("kid"),  # of a single child, the child itself
                *((F.col(v) + F.coalesce(f"{v}_in", F.lit(0))).alias(v) for v in values), *(f"{v}_above" for v in values)),
            "raked")

        # of neighbours in a chain, the one with the largest number drawn this round is spliced out
        def drawn(c: str, turn: int = len(known)):
            return F.xxhash64(F.col(c), F.lit(turn))

        out = F.coalesce((F.col("kids") == 1) & (drawn("node") > drawn("kid")) & (drawn("node") > drawn("parent")) & F.col("parent").isNotNull(), F.lit(False))
        gone = state.where(out)
        if gone.isEmpty():
            continue
        news = gone.select(F.col("kid").alias("of"), F.col("parent").alias("up"), F.col("node").alias("via"), F.lit(0).cast("long").alias("swap"),
                           *(F.col(v).alias(f"{v}_via") for v in values), *((F.col(v) + F.col(f"{v}_above")).alias(f"{v}_more") for v in values))
        swaps = gone.groupBy(F.col("parent").alias("of")).agg(F.expr("bit_xor(node ^ kid)").alias("swap"))
        news = news.unionByName(swaps, allowMissingColumns=True).groupBy("of").agg(
            F.max("up").alias("up"), F.max("via").alias("via"), F.expr("bit_xor(swap)").alias("swap"),
            *(F.max(f"{v}_{k}").alias(f"{v}_{k}") for v in values for k in ("via", "more")))
        changed = stored(state.where(~out).join(news, F.col("node") == F.col("of"), "left"), "spliced")
        spliced.append(changed.where("via is not null").select(
            F.col("via").alias("node"), F.col("node").alias("of"), *((F.col(f"{v}_via") + F.col(f"{v}_above")).alias(f"{v}_own") for v in values)))
        state = changed.select(
            "node", F.coalesce("up", "parent").alias("parent"), "kids", F.col("kid").bitwiseXOR(F.coalesce("swap", F.lit(0))).alias("kid"),
            *values, *((F.col(f"{v}_above") + F.coalesce(f"{v}_more", F.lit(0))).alias(f"{v}_above") for v in values))

    totals = known[0] if known else tree.select("node", *values)
    for more in known[1:]:
        totals = totals.union(more)
    for part in reversed(spliced):
        below = totals.select(F.col("node").alias("child"), *values)
        totals = totals.union(stored(
            part.join(below, F.col("of") == F.col("child")).select("node", *((F.col(v) + F.col(f"{v}_own")).alias(v) for v in values)), "expanded"))
    return totals


def _prefix_keys(turns: pd.Series) -> pd.Series:
    """For each conversation the keys of its openings, from none of its turns to all."""
    out = []
    for own in turns:
        keys = [bytes(16)]
        for turn in own if own is not None else ():
            keys.append(blake2b(keys[-1] + turn["digest"], digest_size=16).digest())
        out.append(keys)
    return pd.Series(out, dtype=object)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` adds ids that may
    have no turns. Turns are ordered by number, null first; equal numbers by content. A null role or
    text is empty. Rows without ``conv_id`` belong to no conversation. Without conversations there
    are no nodes, else there is a root, which has depth 0.

    Nodes have a ``key``, ``conv_id`` (the smallest of their conversations; with ``depth`` it is
    unique), ``depth``, ``parent_conv_id``, ``n_convs`` and ``n_children``; over their subtree
    ``n_leaves`` and ``saved_bytes``, the text that need not be kept again if each node's last turn is
    kept once. The second result has ``conv_id`` and ``key``. While keys are made, a conversation is
    held as some 30 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        whole = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "full")
    keys = F.pandas_udf(_prefix_keys, "array<binary>")
    paths = stored(whole.select("conv_id", keys("turns").alias("keys"), F.transform("turns", lambda t: t["size"]).alias("sizes")), "paths")

    openings = paths.select("conv_id", "keys", "sizes", F.posexplode("keys").alias("depth", "key")).select(
        "conv_id", "depth", "key", F.get("keys", F.col("depth") - 1).alias("above"), F.coalesce(F.get("sizes", F.col("depth") - 1), F.lit(0)).alias("size"))
    nodes = openings.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("above"), F.min("size").alias("size"), F.count("*").alias("n_convs"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("key").alias("above"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(parents, "above", "left"), "linked-nodes")

    # what only one conversation has is a chain that ends in one leaf and saves nothing
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    shared = nodes.where("n_convs > 1").join(below, F.col("node") == F.col("of"), "left").select(
        "node", "parent", F.when(F.col("n_children") > 0, F.col("alone")).otherwise(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"))
    totals = subtree_totals(shared, ["n_leaves", "saved_bytes"]).withColumnRenamed("node", "at")
    trie = nodes.join(below, F.col("node") == F.col("of"), "left").join(totals, F.col("node") == F.col("at"), "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes"))
    return trie, paths.select("conv_id", F.element_at("keys", -1).alias("key"))
