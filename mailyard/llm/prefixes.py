"""The tree of shared beginnings of conversations, and what storing them once would save.

Conversations that start with the same turns share a node for each of these turns. Totals
over whole subtrees come from the tree's Euler tour: each node is entered once and left
once, so what lies below it lies between these two arcs of the tour. The tour is a linked
list whose order no task knows. Ranking that list gives the place of every arc and the
running totals there, and a subtree's total is the difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.operators.order import placed
from mailyard.session import stored

# Turns whose running digests one task works out in one go.
BLOCK_TURNS = 1 << 16
# Arcs that one task ranks at a time.
ARCS_AT_ONCE = 1 << 20
KEY = ["key_a", "key_b"]


def _mixed(*columns: Column) -> list[Column]:
    """Two 64-bit hashes of ``columns``, each of its own."""
    return [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn, with the key of all turns up to there and up to the one before.

    A key combines the hashes of (place, role, text) by exclusive or, so keys of separate
    blocks of turns can be combined as well.
    """
    content = F.sha2(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"), 256)
    own = turns.select("conv_id", "place", F.octet_length("text").cast("long").alias("size"), content.alias("content")) \
        .select("conv_id", "place", "size", F.floor(F.col("place") / BLOCK_TURNS).alias("block"),
                *(h.alias(f"own_{k}") for k, h in zip(KEY, _mixed(F.col("place"), F.col("content")))))
    blocks = own.groupBy("conv_id", "block").agg(*(F.bit_xor(f"own_{k}").alias(k) for k in KEY))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.where("block > 0").select("conv_id").distinct().join(blocks, "conv_id").select(
        "conv_id", "block", *(F.bit_xor(k).over(earlier).alias(f"before_{k}") for k in KEY))
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    running = own.select("*", *(F.bit_xor(f"own_{k}").over(inside).alias(f"run_{k}") for k in KEY))
    keys = [F.col(f"run_{k}").bitwiseXOR(F.coalesce(f"before_{k}", F.lit(0))) for k in KEY]
    return running.join(before, ["conv_id", "block"], "left").select(
        "conv_id", (F.col("place") + 1).alias("depth"), "size", *(c.alias(k) for k, c in zip(KEY, keys)),
        *(c.bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k, c in zip(KEY, keys)))


def _contract(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge arcs of one task that follow each other: each learns its chain's first arc and the sums before it."""
    table = pa.Table.from_batches(source)
    if not table.num_rows:
        return
    arc, following = table["arc"].to_numpy(), table["next"].to_numpy()
    own = np.stack([table[name].to_numpy() for name in _SUMS])
    order = np.argsort(arc)
    found = order[np.minimum(np.searchsorted(arc, following, sorter=order), len(arc) - 1)]
    linked = np.flatnonzero(arc[found] == following)
    # Each arc points to the one before it; doubling the steps reaches the first one.
    none = len(arc)
    back = np.full(none + 1, none)
    back[found[linked]] = linked
    first, sums = np.arange(none + 1), np.zeros((len(own), none + 1), np.int64)
    has = np.flatnonzero(back != none)
    first[has], sums[:, has] = back[has], own[:, back[has]]
    while len(has):
        at = first[has]
        moved = back[at] != none
        has, at = has[moved], at[moved]
        # ``first`` and ``sums`` are read before they are written, so all rows take the same step.
        ahead, more = first[at], sums[:, at]
        first[has] = ahead
        sums[:, has] += more
    last = np.ones(none, bool)
    last[linked] = False
    ends = np.flatnonzero(last)
    beyond, totals = np.zeros(none, np.int64), np.zeros((len(own), none), np.int64)
    beyond[first[ends]] = following[ends]
    totals[:, first[ends]] = sums[:, ends] + own[:, ends]
    yield pa.RecordBatch.from_arrays(
        [pa.array(v) for v in (arc, arc[first[:-1]], beyond, *sums[:, :-1], *totals)],
        ["arc", "first", "next", *(f"before_{n}" for n in _SUMS), *_SUMS])


_SUMS = ["place", "leaves", "tokens"]


def rank_list(arcs: DataFrame, *locality: str, arcs_at_once: int = ARCS_AT_ONCE) -> DataFrame:
    """(arc, place, leaves, tokens): for each arc of a linked list, the sums over all arcs before it.

    ``arcs`` holds ``arc``, ``next`` (-1 at the list's end) and long columns ``place``,
    ``leaves`` and ``tokens`` to sum. Tasks merge neighbouring arcs they both hold into one
    and pass on the shorter list, until one arc is left; then the sums go back the same
    way. The first round deals the arcs out by the columns ``locality``, where neighbours
    tend to be close. Later rounds bring arcs together with their successors by coin: an
    arc that shows tails goes to its successor, which stays put if it shows heads. So a
    quarter of the list is merged in each round, however it runs.
    """
    shape = ", ".join(f"{c} long" for c in ("arc", "first", "next", *(f"before_{n}" for n in _SUMS), *_SUMS))
    columns = ["arc", "next", *_SUMS]
    rounds, count, dealt = [], arcs.count(), None
    while dealt is None or count > 1:
        tasks = -(-count // arcs_at_once)
        if dealt is None:
            dealt = arcs.repartitionByRange(max(tasks, 2), *locality).select(*columns)
        elif tasks == 1:
            dealt = arcs.coalesce(1)
        else:
            heads = F.xxhash64("arc", F.lit(len(rounds))) % 2 == 0
            dealt = arcs.repartition(tasks, F.when(heads, F.col("arc")).otherwise(F.col("next")))
        rounds.append(stored(dealt.mapInArrow(_contract, shape), "tour"))
        arcs = rounds[-1].where("arc = first").select(*columns)
        count = arcs.count()
    sums = arcs.select("arc", *(F.lit(0).cast("long").alias(n) for n in _SUMS))
    for merged in reversed(rounds):
        chains = sums.select(F.col("arc").alias("first"), *(F.col(n).alias(f"first_{n}") for n in _SUMS))
        sums = merged.join(chains, "first").select(
            "arc", *((F.col(f"before_{n}") + F.col(f"first_{n}")).alias(n) for n in _SUMS))
    return sums


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: 2 * node enters a node, 2 * node + 1 leaves it."""
    children = placed(nodes.where("parent is not null").select("parent", "node", "conv_id"), "parent", F.col("conv_id"),
                      F.col("node"))
    following = children.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    siblings = children.join(following, ["parent", "place"], "left").select("node", "sibling")
    eldest = children.where("place = 0").select(F.col("parent").alias("node"), F.col("node").alias("child"))
    linked = nodes.join(eldest, "node", "left").join(siblings, "node", "left")
    leaf = F.col("child").isNull()
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    enter = F.struct((2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"),
                     one.alias("place"), F.when(leaf, one).otherwise(none).alias("leaves"),
                     ((F.col("n_convs") - 1) * F.col("size")).alias("tokens"))
    leave = F.struct((2 * F.col("node") + 1).alias("arc"),
                     F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1)).alias("next"),
                     one.alias("place"), none.alias("leaves"), none.alias("tokens"))
    return linked.select("conv_id", "depth", F.explode(F.array(enter, leave)).alias("arc")).select("conv_id", "depth", "arc.*")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of shared beginnings of conversations: (nodes, ends).

    ``turns`` holds one row per turn: ``conv_id`` and ``place`` (long; places run from 0
    without gaps), ``role`` and ``text``. A null role or text counts as empty; rows without
    a ``conv_id`` belong to no conversation and are left out. ``conversations`` holds every
    ``conv_id`` once, those without turns too. Other columns are ignored.

    A node stands for a sequence of first turns, the root for none. Its row has ``node`` (a
    number), ``conv_id`` (the smallest conversation that starts so), ``depth`` (turns),
    ``parent`` and ``parent_conv_id`` (null at the root), ``n_convs`` (conversations that
    start so), ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved_tokens`` (bytes that its subtree saves when each shared turn is stored once).
    ``ends`` (conv_id, node) says where each conversation ends. Without conversations both are
    empty.
    """
    conversations = conversations.where("conv_id is not null")
    known = turns.where("conv_id is not null").select(
        "conv_id", "place", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    beginnings = stored(_beginnings(known), "beginnings")
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    grown = beginnings.groupBy("depth", *KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size"),
        *(F.min(f"parent_{k}").alias(f"parent_{k}") for k in KEY))
    rooted = root.select(zero.alias("depth"), *(zero.alias(k) for k in KEY), "conv_id", "n_convs", zero.alias("size"),
                         *(F.lit(None).cast("long").alias(f"parent_{k}") for k in KEY))
    named = stored(grown.unionByName(rooted).withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = named.select((F.col("depth") + 1).alias("depth"), *(F.col(k).alias(f"parent_{k}") for k in KEY),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(named.join(above, ["depth", *(f"parent_{k}" for k in KEY)], "left").select(
        "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "size", *KEY), "nodes")
    sums = rank_list(_tour(nodes), "conv_id", "depth")
    side = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    below = sums.groupBy(F.shiftright("arc", 1).alias("node")).agg(
        F.sum(side * F.col("leaves")).alias("n_leaves"), F.sum(side * F.col("tokens")).alias("saved_tokens"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    tree = nodes.join(below, "node").join(children, "node", "left").select(
        "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens")
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last"))
    lengths = conversations.select("conv_id").join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{c}", zero).alias(c) for c in ("depth", *KEY)))
    return tree, lengths.join(nodes.select("node", "depth", *KEY), ["depth", *KEY]).select("conv_id", "node")
