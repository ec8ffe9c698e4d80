"""Conversations rebuilt from reply headers, and how quickly messages are answered.

In-Reply-To and References name the messages that a message answers. Unlike subjects they
tell who answered what, so they give each message a parent and each conversation a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.addresses import mail_address
from mailyard.operators.order import placed
from mailyard.session import stored

# An ID runs from '<' to the next '>'; other text around it is not part of it.
MESSAGE_ID = "<[^>]*>"


def known_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct, non-NULL ``message_id``, with ``columns`` of the row that stands for it.

    That is the row sent first (undated rows last), then the one with the smallest ``msg_key``.
    """
    order = F.struct(F.col("sent_at").isNull().alias("undated"), "sent_at", "msg_key")
    kept = F.min_by(F.struct(*columns), order)
    return messages.where("message_id is not null").groupBy("message_id").agg(kept.alias("row")).select(
        "message_id", "row.*")


def cited_ids() -> Column:
    """The IDs that a message answers, nearest first: In-Reply-To in order, then References from its end."""
    direct = F.regexp_extract_all(F.coalesce("in_reply_to", F.lit("")), F.lit(MESSAGE_ID), 0)
    return F.concat(direct, F.reverse(F.coalesce("reference_ids", F.array().cast("array<string>"))))


def _parents(known: DataFrame) -> DataFrame:
    """(node, parent) of every message in ``known`` (node, message_id, cited): the first cited one that exists."""
    cited = known.select("node", "message_id", F.posexplode("cited").alias("place", "id")).where("id != message_id")
    names = known.select(F.col("message_id").alias("id"), F.col("node").alias("parent"))
    first = cited.select("node", "place", "id").join(names, "id").groupBy("node").agg(F.min_by("parent", "place").alias("parent"))
    return known.select("node").join(first, "node", "left")


def _climb(parents: DataFrame) -> DataFrame:
    """(node, top, steps, open): where each node gets to by following ``parents`` (node, parent).

    Every round doubles the steps taken, so the number of rounds grows with the logarithm of
    the longest chain. Nodes that are still ``open`` at the end belong to a loop or lead into one.
    Each round reads the last one's rows from a table, whose size is known. A checkpoint would
    keep the estimate of the join it came from, a number with twice as many digits every round.
    """
    paths = stored(parents.select(
        "node", F.coalesce("parent", "node").alias("top"), F.col("parent").isNotNull().cast("int").alias("steps"),
        F.col("parent").isNotNull().alias("open")), "paths")
    waiting, before = paths.where("open").count(), None
    # Each round closes the chains up to twice as long as before; if it closes none, none is left.
    while waiting and waiting != before:
        ahead = paths.select(F.col("node").alias("top"), F.col("top").alias("next_top"),
                             F.col("steps").alias("more"), F.col("open").alias("still"))
        moved = paths.where("open").join(ahead, "top").select(
            "node", F.col("next_top").alias("top"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("still").alias("open"))
        paths = stored(paths.where("not open").unionByName(moved), "paths")
        before, waiting = waiting, paths.where("open").count()
    return paths


def _loop_heads(looping: DataFrame) -> DataFrame:
    """(node): the bytewise smallest message of each loop among ``looping`` (node, parent, message_id).

    After at least as many steps as there are nodes, every path ends inside its loop, and
    every node of a loop is such an end and has passed the whole loop.
    """
    paths = stored(looping.select("node", "message_id", F.col("parent").alias("top"), F.col("message_id").alias("least")), "loops")
    steps, size = 1, paths.count()
    while steps < size:
        ahead = paths.select(F.col("node").alias("top"), F.col("top").alias("next_top"), F.col("least").alias("next_least"))
        paths = stored(paths.join(ahead, "top").select(
            "node", "message_id", F.col("next_top").alias("top"), F.least("least", "next_least").alias("least")), "loops")
        steps *= 2
    return paths.where("least = message_id").join(paths.select(F.col("top").alias("node")).distinct(), "node", "left_semi") \
        .select("node")


def reply_trees(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, root_id, depth, thread_messages): every message's place in its conversation.

    ``messages`` has the columns of the ``threaded_messages`` table. A message's parent is the
    nearest message that its reply headers name and the archive holds. Where parents form a
    loop, its bytewise smallest message becomes the first one of the conversation. Work runs
    on numbers instead of the long IDs; the IDs come back at the end.
    """
    known = stored(known_messages(messages, "in_reply_to", "reference_ids").select(
        F.monotonically_increasing_id().alias("node"), "message_id", cited_ids().alias("cited")), "known_messages")
    parents = stored(_parents(known), "parents")
    paths = _climb(parents)
    if not paths.where("open").isEmpty():
        looping = parents.join(paths.where("open").select("node"), "node")
        heads = _loop_heads(looping.join(known.select("node", "message_id"), "node")).withColumn("head", F.lit(True))
        parents = stored(parents.join(heads, "node", "left").select(
            "node", F.when(F.col("head").isNull(), F.col("parent")).alias("parent")), "parents")
        again = _climb(parents.join(paths.where("open").select("node"), "node"))
        paths = paths.where("not open").unionByName(again)
    sizes = paths.groupBy("top").agg(F.count(F.lit(1)).alias("thread_messages"))
    names = known.select("node", "message_id")
    roots = sizes.join(names.withColumnsRenamed({"node": "top", "message_id": "root_id"}), "top")
    return (parents.join(paths, "node").join(roots, "top").join(names, "node")
            .join(names.withColumnsRenamed({"node": "parent", "message_id": "parent_id"}), "parent", "left")
            .select("message_id", "parent_id", "root_id", F.col("steps").cast("int").alias("depth"), "thread_messages"))


def reply_latency(messages: DataFrame) -> DataFrame:
    """(sender, messages, answered, mean_seconds, median_seconds): how fast each sender's mail is answered.

    ``messages`` has the columns of the ``threaded_messages`` table. A message's first reply is
    the earliest message that names it in its reply headers and was not sent before it. The
    medians are exact: answers are put in order per sender, in ranges, so that one sender's
    may be spread over many tasks.
    """
    dated = stored(known_messages(messages, "sender", "sent_at", "in_reply_to", "reference_ids").where("sent_at is not null")
                   .select("message_id", "sender", "sent_at", F.array_distinct(cited_ids()).alias("cited")), "dated_messages")
    replies = dated.select(F.col("message_id").alias("reply"), F.col("sent_at").alias("replied_at"),
                           F.explode("cited").alias("message_id")).where("reply != message_id")
    sent = dated.where("sender is not null").select("message_id", "sender", "sent_at")
    first = replies.join(sent, "message_id").where("replied_at >= sent_at").groupBy("message_id").agg(
        F.any_value("sender").alias("sender"),
        F.min(F.unix_micros("replied_at") - F.unix_micros("sent_at")).alias("wait"))
    waits = placed(first.select("sender", "wait"), "sender", F.col("wait"))
    totals = waits.groupBy("sender").agg(F.count(F.lit(1)).alias("answered"), (F.avg("wait") / 1e6).alias("mean_seconds"))
    middle = waits.join(totals.select("sender", "answered"), "sender").where(
        "place = floor((answered - 1) / 2) or place = floor(answered / 2)")
    medians = middle.groupBy("sender").agg((F.avg("wait") / 1e6).alias("median_seconds"))
    counts = sent.groupBy("sender").agg(F.count(F.lit(1)).alias("messages"))
    return counts.join(totals, "sender", "left").join(medians, "sender", "left").select(
        "sender", "messages", F.coalesce("answered", F.lit(0)).alias("answered"), "mean_seconds", "median_seconds")


def missing_messages(messages: DataFrame) -> DataFrame:
    """(missing_id, mentions, sent_after, sent_before, people): messages that others name but the archive lacks.

    ``messages`` has the columns of the ``threaded_messages`` table. A missing message was sent
    before every message that names it, and after those that stand before it in a list of
    references, which runs from the oldest to the newest. ``people`` are the addresses of those
    who answered it or got the answers.
    """
    direct = F.array_distinct(F.regexp_extract_all(F.coalesce("in_reply_to", F.lit("")), F.lit(MESSAGE_ID), 0))
    known = stored(messages.where("message_id is not null").groupBy(F.col("message_id").alias("id")).agg(
        F.min("sent_at").alias("known_at")).withColumn("held", F.lit(True)), "known_ids")
    listed = messages.select("msg_key", "sent_at", F.posexplode("reference_ids").alias("place", "id"))
    answered = messages.select("msg_key", "sent_at", F.lit(None).cast("int").alias("place"), F.explode(direct).alias("id"))
    named = listed.unionByName(answered).where("id is not null").join(known, "id", "left")
    # A window holds one message's references.
    earlier = Window.partitionBy("msg_key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    after = F.max(F.when(F.col("place").isNotNull(), F.col("known_at"))).over(earlier)
    mentions = named.withColumn("after", after).where("held is null").groupBy("msg_key", "id").agg(
        F.min_by("after", "place").alias("after"), F.any_value("sent_at").alias("sent_at"))
    found = mentions.groupBy("id").agg(F.count(F.lit(1)).alias("mentions"), F.max("after").alias("sent_after"),
                                       F.min("sent_at").alias("sent_before"))
    last = F.try_element_at("reference_ids", F.lit(-1))
    answers = messages.select(F.explode(F.array_union(direct, F.array(last))).alias("id"), F.concat(
        F.array("sender"), F.coalesce("recipients", F.array().cast("array<string>"))).alias("people"))
    texts = answers.where("id is not null").join(known, "id", "left_anti").select("id", F.explode("people").alias("text")).distinct()
    people = texts.select("id", mail_address(F.col("text")).alias("address")).where("address != ''").groupBy("id").agg(
        F.array_sort(F.collect_set("address")).alias("people"))
    return found.join(people, "id", "left").select(
        F.col("id").alias("missing_id"), "mentions", "sent_after", "sent_before",
        F.coalesce("people", F.array().cast("array<string>")).alias("people"))
