"""What an address is called, who else it may belong to, how tightly it is tied to others, what
news could reach it, and when it writes unusually much."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.addresses import bare_address, mail_address
from mailyard.functions.headers import java_trim
from mailyard.operators.graph import graph_edges, graph_nodes
from mailyard.operators.order import placed
from mailyard.session import materialize, stored

WEEKS_BEFORE = 20
# Addresses are dealt into blocks of about this many contacts, and into BLOCKS at least.
BLOCK_CONTACTS = 2_000_000
BLOCKS = 8
# An address with more contacts than this has them counted in slices.
SLICE_CONTACTS = 1_000_000
NEWS_SINCE = datetime(2001, 1, 1, tzinfo=timezone.utc)


def address_book(messages: DataFrame) -> DataFrame:
    """(address, name, spellings, first_seen, last_seen): one entry per address, whatever its spelling.

    The address is the text in angle brackets, or all of it, trimmed and in lower case. ``name``
    is the display name most used with it by senders (ties: the smallest). Rows are reduced to
    distinct texts first, so each text is taken apart once and a very common one costs little.
    """
    senders = messages.select(F.col("sender").alias("text"), "sent_at", F.lit(1).alias("use"))
    recipients = messages.select(F.explode("recipients").alias("text"), "sent_at", F.lit(0).alias("use"))
    texts = senders.unionByName(recipients).where("text is not null").groupBy("text").agg(
        F.sum("use").alias("uses"), F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
    shown = F.when(F.col("text").rlike("(?s)<.*>"), java_trim(F.substring_index("text", "<", 1)))
    named = texts.select(
        mail_address(F.col("text")).alias("address"),
        F.regexp_replace(shown, r'(?s)\A"(.*)"\z', "$1").alias("name"), "uses", "first", "last").where("address != ''")
    spelled = named.select("address", F.when((F.col("uses") > 0) & (F.col("name") != ""), F.col("name")).alias("name"),
                           "uses", "first", "last").groupBy("address", "name").agg(
        F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("texts"), F.min("first").alias("first"), F.max("last").alias("last"))
    order = F.struct(F.col("name").isNull(), -F.col("uses"), "name")
    return spelled.groupBy("address").agg(
        F.min_by("name", order).alias("name"), F.sum("texts").alias("spellings"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def correspondent_cores(messages: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(address, correspondents, core): how many addresses each one writes with, and how deep it sits among them.

    ``core`` is the greatest k for which the address belongs to a set whose members each have k
    links within it. Every address starts with its number of links as an estimate. In each
    round it lowers it to the greatest k for which k of its neighbours' estimates reach k, until
    none changes (Lü et al., 2016). Estimates are counted per value before they are compared, so
    an address with very many links is no large group. Raises ``RuntimeError`` after
    ``max_rounds``; long chains of addresses take as many rounds as half their length.
    """
    nodes = materialize(graph_nodes(messages).where("node is not null").select(
        "node", F.monotonically_increasing_id().alias("nid")))
    pairs = graph_edges(messages).where("src != dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    numbered = pairs.join(nodes.select(F.col("node").alias("a"), F.col("nid").alias("x")), "a").join(
        nodes.select(F.col("node").alias("b"), F.col("nid").alias("y")), "b").select("x", "y")
    links = materialize(numbered.unionByName(numbered.select(F.col("y").alias("x"), F.col("x").alias("y"))))
    degrees = materialize(links.groupBy(F.col("x").alias("nid")).agg(F.count(F.lit(1)).alias("core")))
    cores, total = degrees, degrees.agg(F.sum("core")).first()[0]
    reached = F.sum("n").over(Window.partitionBy("x").orderBy(F.col("core").desc()))
    for _ in range(max_rounds):
        around = links.join(cores.select(F.col("nid").alias("y"), "core"), "y").groupBy("x", "core").agg(
            F.count(F.lit(1)).alias("n"))
        cores = materialize(around.select("x", F.least("core", reached).alias("core")).groupBy(F.col("x").alias("nid")).agg(
            F.max("core").alias("core")))
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if total == before:
            break
    else:
        raise RuntimeError(f"cores did not settle in {max_rounds} rounds")
    return nodes.join(degrees.withColumnRenamed("core", "correspondents"), "nid", "left").join(cores, "nid", "left").select(
        F.col("node").alias("address"), F.coalesce("correspondents", F.lit(0)).alias("correspondents"),
        F.coalesce("core", F.lit(0)).cast("int").alias("core"))


def unusual_weeks(messages: DataFrame) -> DataFrame:
    """(address, week, n, usual, spread, score): each address's weeks against its twenty weeks before.

    ``usual`` and ``spread`` are the mean and the standard deviation of the weekly numbers of
    messages, weeks without mail included; ``score`` says by how many spreads (at least 1) a
    week exceeds the usual. Weeks begin on Monday, in UTC. Messages are counted per week first,
    so a window holds one address's weeks, not its messages.
    """
    # Days are counted from 1970-01-01, a Thursday.
    week = F.floor((F.floor(F.unix_seconds("sent_at") / 86400) + 3) / 7).alias("number")
    weeks = messages.where("sender is not null and sent_at is not null").select(
        bare_address(F.col("sender")).alias("address"), week).groupBy("address", "number").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("address").orderBy("number").rangeBetween(-WEEKS_BEFORE, -1)
    sums = weeks.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("sum"),
                        F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)).alias("squares"))
    measured = sums.select(
        "address", F.date_add(F.lit("1970-01-01").cast("date"), (F.col("number") * 7 - 3).cast("int")).alias("week"), "n",
        (F.col("sum") / WEEKS_BEFORE).alias("usual"),
        (F.sqrt(WEEKS_BEFORE * F.col("squares") - F.col("sum") * F.col("sum")) / WEEKS_BEFORE).alias("spread"))
    return measured.withColumn("score", (F.col("n") - F.col("usual")) / F.greatest("spread", F.lit(1.0)))


def _count_shared(pairs: pa.Table, contacts: pa.Table) -> pa.Table:
    """How many contacts each two addresses of one cell share: marks one's contacts and looks up the other's."""
    values = np.unique(contacts["contact"].to_numpy(), return_inverse=True)[1]
    order = np.argsort(contacts["owner"].to_numpy(), kind="stable")
    owners, values = contacts["owner"].to_numpy()[order], values[order]
    pairs = pairs.sort_by("x")
    low, high = ([np.searchsorted(owners, pairs[c].to_numpy(), side) for side in ("left", "right")] for c in "xy")
    shared, own = np.zeros(pairs.num_rows, np.int64), np.zeros(len(values), bool)
    firsts = np.flatnonzero(np.diff(pairs["x"].to_numpy(), prepend=0) | (np.arange(pairs.num_rows) == 0))
    for first, last in zip(firsts, [*firsts[1:], pairs.num_rows]):
        mine = values[low[0][first]:low[1][first]]
        own[mine] = True
        starts, sizes = high[0][first:last], (high[1] - high[0])[first:last]
        ends = np.cumsum(sizes)
        found = np.cumsum(own[values[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]], dtype=np.int64)
        shared[first:last] = np.diff(np.append(0, found)[ends], prepend=0)
        own[mine] = False
    return pairs.select(["x", "y", "both"]).append_column("shared", pa.array(shared))


def _shared_contacts(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """(x, y, both, shared): the number of common contacts of each of the ``pairs`` (x, y, both) of address hashes.

    Addresses are dealt into blocks. Each two blocks meet in a cell, which gets their contacts
    once, however many pairs it compares. Contacts are told apart by 64-bit hashes.
    """
    named = pairs.select(F.explode(F.array("x", "y")).alias("owner")).distinct()
    contacts = stored(links.select(F.xxhash64("a").alias("owner"), F.xxhash64("b").alias("contact")).join(named, "owner"), "contacts")
    most = contacts.groupBy("owner").count().agg(F.sum("count").alias("all"), F.max("count").alias("one")).first()
    blocks, slices = max(BLOCKS, -(-(most["all"] or 0) // BLOCK_CONTACTS)), 1 + (most["one"] or 0) // SLICE_CONTACTS
    block = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks))
    cell = lambda one, other: (F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))
    dealt = pairs.select("*", *cell(block("x"), block("y")), every(slices).alias("slice"))
    spread = contacts.select("*", every(blocks).alias("other")).select(
        "owner", "contact", *cell(block("owner"), F.col("other")), F.pmod("contact", F.lit(slices)).alias("slice"))
    where = ("low", "high", "slice")
    return dealt.groupBy(*where).cogroup(spread.groupBy(*where)).applyInArrow(
        _count_shared, "x long, y long, both long, shared long").groupBy("x", "y", "both").agg(F.sum("shared").alias("shared"))


def same_owner_addresses(messages: DataFrame, min_shared: int = 5, min_similarity: float = 0.5) -> DataFrame:
    """(address_a, address_b, shared, similarity, same_name): pairs of addresses with nearly the same contacts.

    An address's contacts are all others that it wrote to or got mail from. ``similarity`` is the
    number of common contacts over the number that either has. Contacts are ordered from rare to
    common, and two sets that are similar enough share one in the first part of that order. Only
    that part is joined, so a contact that very many people have seldom makes pairs. Common
    contacts are then counted block by block, see :func:`_shared_contacts`.
    """
    sent = messages.where("sender is not null").select("sender", F.explode("recipients").alias("recipient")).distinct()
    edges = sent.select(mail_address(F.col("sender")).alias("a"), mail_address(F.col("recipient")).alias("b")).where(
        "a != b and a != '' and b != ''")
    links = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "contacts")
    sizes = links.groupBy("a").agg(F.count(F.lit(1)).alias("size"))
    # Links go both ways, so a contact is as common as its own contacts are many.
    common = sizes.select(F.col("a").alias("b"), F.col("size").alias("uses"))
    open_links = links.join(sizes.where(F.col("size") >= min_shared), "a").join(common, "b")
    ordered = placed(open_links.select("a", "b", "size", "uses"), "a", F.col("uses"), F.col("b"))
    # Rounded down a little, so that no pair is lost to the arithmetic.
    needed = F.greatest(F.lit(min_shared), F.ceil(F.col("size") * min_similarity - 1e-6))
    first = stored(ordered.where(F.col("place") <= F.col("size") - needed), "rare_contacts")
    other = first.select("b", *(F.col(c).alias(f"other_{c}") for c in ("a", "size", "place")))
    together = F.greatest(F.lit(float(min_shared)), (F.col("size") + F.col("other_size")) * (
        min_similarity / (1 + min_similarity)) - 1e-6)
    pairs = first.join(other, "b").where(
        (F.col("a") < F.col("other_a")) & (F.least("size", "other_size") >= together)
        & (F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) >= together)) \
        .select(F.xxhash64("a").alias("x"), F.xxhash64("other_a").alias("y"), (F.col("size") + F.col("other_size")).alias("both"))
    counted = _shared_contacts(stored(pairs.distinct(), "pairs"), links)
    close = counted.withColumn("similarity", F.col("shared") / (F.col("both") - F.col("shared"))).where(
        (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity))
    keys = links.select("a", F.xxhash64("a").alias("x")).distinct()
    alike = stored(close.join(keys, "x").join(keys.select(F.col("a").alias("c"), F.col("x").alias("y")), "y"), "alike")
    names = materialize(address_book(messages).where("name is not null").select("address", "name"))
    return (alike.join(names.withColumnsRenamed({"address": "a", "name": "name_a"}), "a", "left")
            .join(names.withColumnsRenamed({"address": "c", "name": "name_c"}), "c", "left")
            .select(F.col("a").alias("address_a"), F.col("c").alias("address_b"), "shared", "similarity",
                    F.coalesce(F.col("name_a") == F.col("name_c"), F.lit(False)).alias("same_name")))


def news_spread(messages: DataFrame, start: str | None = None, since: datetime = NEWS_SINCE) -> DataFrame:
    """(address, reached_at, told_by): who could have learned what ``start`` knew, when first and from whom.

    News passes with every message to its recipients, who can pass it on with any later one.
    ``start`` defaults to the address that sent most of the messages since ``since``. Each round
    follows only the mail of addresses that were just reached, or reached earlier than known
    before; there are as many rounds as the longest chain of first tellings has messages.
    """
    considered = messages.where(F.col("sender").isNotNull() & (
        F.col("sent_at") >= F.timestamp_micros(F.lit(int(since.timestamp()) * 1_000_000 + since.microsecond))))
    if start is None:
        senders = considered.groupBy("sender").agg(F.count(F.lit(1)).alias("n")).groupBy(
            mail_address(F.col("sender")).alias("address")).agg(F.sum("n").alias("n")).where("address != ''")
        most = senders.orderBy(F.col("n").desc(), "address").first()
        start = most.address if most else ""
    texts = considered.select("sender", "sent_at", F.explode("recipients").alias("recipient")).distinct()
    told = stored(texts.select(
        mail_address(F.col("sender")).alias("source"), mail_address(F.col("recipient")).alias("address"), "sent_at").where(
        (F.col("address") != start) & (F.col("address") != "") & (F.col("source") != F.col("address"))), "tellings")

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("address").agg(F.min(F.struct("sent_at", "source")).alias("first"))

    reached = stored(earliest(told.where(F.col("source") == start)).withColumn("news", F.lit(True)), "reached")
    while not reached.where("news").isEmpty():
        tellers = reached.where("news").select(F.col("address").alias("source"), F.col("first.sent_at").alias("known_at"))
        passed = earliest(told.join(tellers, "source").where("sent_at > known_at"))
        before = reached.select("address", F.col("first").alias("before"))
        reached = stored(before.join(passed, "address", "full").select(
            "address", F.least("before", "first").alias("first"),
            F.coalesce(F.col("first.sent_at") < F.col("before.sent_at"), F.col("before").isNull()).alias("news")), "reached")
    return reached.select("address", F.col("first.sent_at").alias("reached_at"), F.col("first.source").alias("told_by"))
