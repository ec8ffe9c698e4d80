"""The who-mails-whom graph: PageRank over To entries and connected groups of correspondents.

Nodes are bare sender addresses (the text inside the sender's angle brackets, else the
whole sender) and every To entry. Both algorithms iterate joins and aggregations on
Spark, checkpointing the per-node or per-edge table each round so the plan never
grows; join sides are chosen at run time by adaptive execution from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.addresses import bare_address
from mailyard.session import materialize, stored

DAMPING = 0.85


def graph_edges(messages: DataFrame) -> DataFrame:
    """(src, dst, w): To entries per (bare sender, recipient), repeats and self-loops included."""
    rows = messages.where(F.col("sender").isNotNull()).select(
        bare_address(F.col("sender")).alias("src"), F.explode("recipients").alias("dst"))
    return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def graph_nodes(messages: DataFrame) -> DataFrame:
    """(node): every bare sender of a message with a sender, and every To entry."""
    senders = messages.where(F.col("sender").isNotNull()).select(
        bare_address(F.col("sender")).alias("node"))
    recipients = messages.select(F.explode("recipients").alias("node"))
    return senders.unionByName(recipients).distinct()


def _materialize(df: DataFrame) -> DataFrame:
    return materialize(df)


def _numbered_graph(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((node, nid), (s, d, w)): every node with a unique long id, and the edges by id.

    The iterations then shuffle and join 8-byte ids instead of address texts. Ids come
    from ``monotonically_increasing_id`` and are fixed by a checkpoint before use;
    addresses are joined back once, at the end.
    """
    ids = _materialize(graph_nodes(messages).select(
        "node", F.monotonically_increasing_id().alias("nid")))
    edges = (graph_edges(messages)
             .join(ids.select(F.col("node").alias("src"), F.col("nid").alias("s")), "src")
             .join(ids.select(F.col("node").alias("dst"), F.col("nid").alias("d")), "dst")
             .select("s", "d", "w"))
    return ids, edges


# A source with more out-edges than this is a hot key: its edges are kept apart, spread
# evenly, and joined with a broadcast of just the hot sources' ranks, whose row count
# is at most (edges / HEAVY_OUT_EDGES).
HEAVY_OUT_EDGES = 1_000_000


def pagerank(messages: DataFrame, tolerance: float = 1e-6, max_iterations: int = 200,
             heavy_out_edges: int = HEAVY_OUT_EDGES) -> DataFrame:
    """(address, rank): PageRank with damping 0.85 over To entries, ranks summing to 1.

    Edge u -> v weighs the number of To entries from u to v; a node without out-edges
    spreads its rank evenly over all nodes. Iterates until no rank changes by more than
    ``tolerance`` relative to itself (the remaining error is then below about six times
    that); raises ``RuntimeError`` if that takes more than ``max_iterations`` rounds.

    The edge table, the largest input of every round, is checkpointed once, then
    hash-partitioned by source and cached, so each round shuffles only the per-node
    ranks and the pre-summed inflow, never the edges. Sources with more than
    ``heavy_out_edges`` out-edges would make one cached partition hold a large share of
    all edges: their edges are kept apart, spread evenly, and joined with a broadcast of
    just those sources' ranks.
    """
    spark = messages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids, edges = _numbered_graph(messages)
    sources = edges.groupBy("s").agg(F.sum("w").alias("out_w"), F.count(F.lit(1)).alias("degree"))
    has_out = sources.select(F.col("s").alias("nid"), F.lit(False).alias("_no_out"))
    flagged = _materialize(ids.select("nid").join(has_out, "nid", "left").select(
        "nid", F.coalesce("_no_out", F.lit(True)).alias("dangling")))
    n = flagged.count()
    if n == 0:
        return ids.select(F.col("node").alias("address"), F.lit(0.0).alias("rank"))
    links = _materialize(edges.join(sources, "s").select(
        "s", "d", (F.col("w") / F.col("out_w")).alias("share"),
        (F.col("degree") > heavy_out_edges).alias("_heavy")))
    light = links.where(~F.col("_heavy")).drop("_heavy").repartition(parts, "s").persist()
    # Build the cache before the first round: its partitioning is known to the planner
    # only once it exists, and the first round would otherwise shuffle the edges again.
    light.count()
    heavy = links.where(F.col("_heavy")).drop("_heavy")
    hot = _materialize(sources.where(F.col("degree") > heavy_out_edges).select(F.col("s").alias("nid")))
    any_hot = hot.limit(1).count() > 0
    ranks = flagged.select("nid", "dangling", F.lit(1.0 / n).alias("rank"))
    # Every node starts at 1/n, so the dangling nodes hold (their count) / n.
    dangling_mass = flagged.where("dangling").count() / n
    try:
        for _ in range(max_iterations):
            sent = ranks.join(light, ranks.nid == light.s).select(
                "d", (F.col("rank") * F.col("share")).alias("part"))
            if any_hot:
                hot_ranks = ranks.join(F.broadcast(hot), "nid").select(F.col("nid").alias("s"), "rank")
                sent = sent.unionByName(heavy.join(F.broadcast(hot_ranks), "s").select(
                    "d", (F.col("rank") * F.col("share")).alias("part")))
            flow = sent.groupBy("d").agg(F.sum("part").alias("inflow"))
            base = (1.0 - DAMPING) / n + DAMPING * dangling_mass / n
            updated = _materialize(
                ranks.join(flow, ranks.nid == flow.d, "left").select(
                    "nid", "dangling",
                    (F.lit(base) + DAMPING * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                    F.col("rank").alias("_previous")))
            change, dangling_mass = updated.agg(
                F.max(F.abs(F.col("rank") - F.col("_previous")) / F.col("_previous")),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
            ranks = updated.drop("_previous")
            if change < tolerance:
                break
        else:
            raise RuntimeError(f"PageRank did not converge in {max_iterations} rounds")
    finally:
        light.unpersist()
    return ranks.join(ids, "nid").select(F.col("node").alias("address"), "rank")


def _ordered(nid: Column) -> Column:
    """Node key for the star steps: a pseudo-random rank (64-bit hash), ties broken by the id.

    Ordering nodes by a hash rather than by name or id keeps the number of rounds small
    whatever the addresses look like (a chain named in sorted order is the worst case
    for name order), and the id inside keeps the key exact.
    """
    return F.struct(F.xxhash64(nid).alias("h"), nid.alias("id"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood.

    ``edges`` holds every undirected edge once as ``(hi, lo)`` with ``hi > lo``; so
    does the result. Every edge gives exactly one edge, so the edge count never grows.
    """
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = smallest.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(own).where(F.col("hi") != F.col("lo")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds when no node has two smaller neighbours and no node is both a leaf and
    a centre; both star steps then leave the edges as they are.
    """
    roles = edges.select(F.col("hi").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    bad = (roles.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
           .where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))))
    return bad.limit(1).count() == 0


def connected_groups(messages: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(address, group, group_size): each node's connected component in the undirected graph.

    ``group`` is the bytewise smallest address of the component. The edges are reduced
    to one star per component by alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which takes
    O(log^2 n) rounds with random node order, independent of the graph's diameter.
    Each round is two joins and aggregations on Spark and one stored table; a node of
    very high degree is one join key that adaptive execution splits. Raises
    ``RuntimeError`` if the edges are not stars after ``max_rounds`` rounds.
    """
    ids, numbered = _numbered_graph(messages)
    links = numbered.where(F.col("s") != F.col("d"))
    keyed = links.select(_ordered(F.col("s")).alias("x"), _ordered(F.col("d")).alias("y"))
    edges = stored(keyed.select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo")).distinct(), "edges")
    for _ in range(max_rounds):
        if _is_star_forest(edges):
            break
        edges = stored(_small_star(_large_star(edges)), "edges")
    else:
        if not _is_star_forest(edges):
            raise RuntimeError(f"connected groups did not converge in {max_rounds} rounds")
    nodes = ids.select("node", _ordered(F.col("nid")).alias("key"))
    centres = edges.select(F.col("hi").alias("key"), F.col("lo").alias("centre"))
    labelled = nodes.join(centres, "key", "left").select(
        "node", F.coalesce("centre", "key").alias("centre"))
    groups = labelled.groupBy("centre").agg(F.min("node").alias("group"),
                                            F.count(F.lit(1)).alias("group_size"))
    return labelled.join(groups, "centre").select(
        F.col("node").alias("address"), "group", "group_size")
