"""Counting statistics over the parsed ``messages`` table.

Every count is a ``groupBy`` whose partial aggregation runs before the shuffle, so a
sender, recipient or subject holding a large share of all mail is pre-summed in each
task and never concentrates raw rows in one task. Each statistic keeps its own rule
about which messages count; there is no shared "valid message" filter.

Mixed-grain statistics use grouping sets: one scan, one ``Expand``, one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions.addresses import bare_address
from mailyard.functions.calendar import calendar_parts
from mailyard.functions.folders import is_sent_folder
from mailyard.operators.transforms import explode_recipients, size_bucket
from mailyard.functions.subjects import thread_of


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _dated(messages: DataFrame, tz: str, *parts: str) -> DataFrame:
    cal = calendar_parts(F.col("sent_at"), tz)
    return (messages.where(F.col("sent_at").isNotNull())
            .select("*", *[cal[p].alias(p) for p in parts]))


def count_by_size(messages: DataFrame, width_kb: int = 20) -> DataFrame:
    """Messages with a sender per size bucket: (size_kb, n)."""
    return _count(messages.where(F.col("sender").isNotNull())
                  .select(size_bucket(F.col("size_bytes"), width_kb).alias("size_kb")), "size_kb")


def _threads(messages: DataFrame) -> DataFrame:
    return (messages.select("sender", thread_of(F.col("subject")).alias("thread"))
            .where(F.col("thread") != ""))


def count_by_thread(messages: DataFrame) -> DataFrame:
    """Thread length: messages per non-empty thread, sender not needed: (thread, n)."""
    return _count(_threads(messages), "thread")


def count_by_thread_sender(messages: DataFrame) -> DataFrame:
    """Each sender's messages within each thread: (thread, sender, n)."""
    return _count(_threads(messages).where(F.col("sender").isNotNull()), "thread", "sender")


def thread_activity(messages: DataFrame) -> DataFrame:
    """Thread counts and per-sender thread counts from one pass: (grain, thread, sender, n).

    Grain 'THREAD' counts all of a thread's messages, senderless mail included; grain
    'THREAD_SENDER' counts each non-NULL sender's. Senderless rows are dropped from the
    finer grain only after aggregating, so they still count toward their thread.
    """
    counted = (_threads(messages)
               .groupingSets([["thread"], ["thread", "sender"]], "thread", "sender")
               .agg(F.count(F.lit(1)).alias("n"), F.grouping("sender").alias("_coarse")))
    return (counted.where((F.col("_coarse") == 1) | F.col("sender").isNotNull())
            .select(F.when(F.col("_coarse") == 1, "THREAD").otherwise("THREAD_SENDER").alias("grain"),
                    "thread", "sender", "n"))


def count_by_year(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    return _count(_dated(messages, tz, "year").select("year"), "year")


def count_by_month(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    return _count(_dated(messages, tz, "year", "month").select("year", "month"), "year", "month")


def count_by_date(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    return _count(_dated(messages, tz, "date").select("date"), "date")


def count_by_weekday(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    return _count(_dated(messages, tz, "day_of_week").select("day_of_week"), "day_of_week")


def count_by_hour(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    return _count(_dated(messages, tz, "hour").select("hour"), "hour")


def weekday_hour_grid(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Dated messages per (day_of_week, hour): heat-map data, at most 168 rows."""
    return _count(_dated(messages, tz, "day_of_week", "hour").select("day_of_week", "hour"),
                  "day_of_week", "hour")


PERIOD_GRAINS = ["YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "HOUR"]


def count_by_period(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Year, month, day, weekday and hour counts of dated messages from one pass.

    Columns (grain, year, month, day, day_of_week, hour, n); a row sets only the columns
    of its grain, the others are NULL. Messages are counted per day and hour first; the
    five grains are summed from that small table.
    """
    parts = ["year", "month", "day", "day_of_week", "hour"]
    hourly = _count(_dated(messages, tz, *parts).select(*parts), *parts)
    sets = [["year"], ["year", "month"], ["year", "month", "day"], ["day_of_week"], ["hour"]]
    counted = (hourly.groupingSets(sets, *parts)
               .agg(F.sum("n").alias("n"), F.grouping_id(*parts).alias("_gid")))
    # grouping_id bits, most significant first: year, month, day, day_of_week, hour.
    grain = (F.when(F.col("_gid") == 0b01111, "YEAR")
             .when(F.col("_gid") == 0b00111, "MONTH")
             .when(F.col("_gid") == 0b00011, "DAY")
             .when(F.col("_gid") == 0b11101, "DAY_OF_WEEK")
             .otherwise("HOUR"))
    return counted.select(grain.alias("grain"), *parts, "n")


def count_sent(messages: DataFrame) -> DataFrame:
    """Messages per exact sender text: (sender, n)."""
    return _count(messages.where(F.col("sender").isNotNull()).select("sender"), "sender")


def count_received(messages: DataFrame) -> DataFrame:
    """To entries per exact recipient text, repeats included: (recipient, n)."""
    return _count(explode_recipients(messages).select("recipient"), "recipient")


def count_received_with_copies(copies: DataFrame) -> DataFrame:
    """(recipient, to_n, cc_n, bcc_n, n): entries per address from :func:`copy_recipients` rows.

    ``n`` sums all three kinds; ``to_n`` equals :func:`count_received` over the same mail.
    One aggregation with partial sums before the shuffle.
    """
    kind = F.col("kind")
    return copies.groupBy("recipient").agg(
        F.count_if(kind == "to").alias("to_n"), F.count_if(kind == "cc").alias("cc_n"),
        F.count_if(kind == "bcc").alias("bcc_n"), F.count(F.lit(1)).alias("n"))


def _by_period(rows: DataFrame, who: str, tz: str) -> DataFrame:
    dated = _dated(rows, tz, "year", "month").select(who, "year", "month")
    counted = (dated.groupingSets([[who, "year"], [who, "year", "month"]], who, "year", "month")
               .agg(F.count(F.lit(1)).alias("n"), F.grouping("month").alias("_coarse")))
    return counted.select(F.when(F.col("_coarse") == 1, "YEAR").otherwise("MONTH").alias("grain"),
                          who, "year", "month", "n")


def count_sent_by_period(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per sender, messages by year and by month: (grain, sender, year, month, n)."""
    return _by_period(messages.where(F.col("sender").isNotNull()), "sender", tz)


def count_received_by_period(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per recipient, To entries by year and by month of the sent date."""
    return _by_period(explode_recipients(messages), "recipient", tz)


def count_by_mailbox(messages: DataFrame) -> DataFrame:
    """Messages and bytes per (person, folder) label."""
    return (messages.groupBy("person", "folder")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").cast("long").alias("total_bytes")))


def _per_sender(messages: DataFrame) -> DataFrame:
    """(person, folder, address, n): messages per folder and lower-case bare sender."""
    return _count(messages.select(
        "person", "folder", F.lower(bare_address(F.col("sender"))).alias("address")),
        "person", "folder", "address")


def _owners(per_sender: DataFrame) -> DataFrame:
    sent = per_sender.where(is_sent_folder(F.col("folder")) & F.col("address").isNotNull())
    totals = sent.groupBy("person", "address").agg(F.sum("n").alias("n"))
    best = totals.groupBy("person").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), F.col("address"))).alias("_best"))
    return best.select("person", F.col("_best.address").alias("owner"))


def mailbox_owners(messages: DataFrame) -> DataFrame:
    """(person, owner): the address that sent most of the mail in each mailbox's sent folders.

    Addresses are bare senders in lower case; ties go to the smaller address. Mailboxes
    without sent-folder mail have no row. Every aggregation pre-sums per task, so a
    mailbox holding a large share of the mail never gathers its rows in one task.
    """
    return _owners(_per_sender(messages))


def folder_sender_mix(messages: DataFrame) -> DataFrame:
    """(person, folder, owner, messages, from_owner, owner_share) per mailbox folder.

    ``owner`` is the mailbox's :func:`mailbox_owners` address; ``from_owner`` counts the
    folder's messages whose bare sender (lower case) is that owner, and ``owner_share``
    is their share, NULL for a mailbox without an owner. A sent folder with a low share,
    or an inbox with a high one, points at a mislabelled folder. Messages are counted
    per (person, folder, sender address) and the owners come from the same counts
    restricted to sent folders (the optimizer pushes that restriction into its scan,
    so that branch reads and shuffles only sent-folder rows); the join with the
    owners, one row per mailbox, sees pre-summed rows.
    """
    per_sender = _per_sender(messages)
    owned = per_sender.join(_owners(per_sender), "person", "left")
    from_owner = F.sum(F.when(F.col("address") == F.col("owner"), F.col("n")).otherwise(0))
    mix = owned.groupBy("person", "folder", "owner").agg(
        F.sum("n").cast("long").alias("messages"), from_owner.cast("long").alias("from_owner"))
    share = F.when(F.col("owner").isNotNull(), F.col("from_owner") / F.col("messages"))
    return mix.select("person", "folder", "owner", "messages", "from_owner",
                      share.cast("double").alias("owner_share"))


def count_pairs(messages: DataFrame) -> DataFrame:
    """Who mails whom: To entries per (sender, recipient), senders with display names."""
    return _count(explode_recipients(messages.where(F.col("sender").isNotNull()))
                  .select("sender", "recipient"), "sender", "recipient")


def address_activity(messages: DataFrame) -> DataFrame:
    """Per bare address, messages sent and To entries received side by side.

    One scan and one aggregation: each message contributes a (sender, 1, 0) entry and a
    (recipient, 0, 1) entry per To element, summed per address, so no join is needed.
    """
    sent = F.filter(F.array(F.struct(
        bare_address(F.col("sender")).alias("address"), F.lit(1).alias("sent"),
        F.lit(0).alias("received"))), lambda e: e["address"].isNotNull())
    received = F.transform(F.coalesce(F.col("recipients"), F.array().cast("array<string>")),
                           lambda r: F.struct(r.alias("address"), F.lit(0).alias("sent"),
                                              F.lit(1).alias("received")))
    entries = messages.select(F.explode(F.concat(sent, received)).alias("_e")).select("_e.*")
    return entries.groupBy("address").agg(F.sum("sent").cast("long").alias("sent"),
                                          F.sum("received").cast("long").alias("received"))


def thread_by_month(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Messages per (thread, year, month), dated rows with a non-empty thread."""
    dated = _dated(messages.select("subject", "sent_at"), tz, "year", "month")
    rows = dated.select(thread_of(F.col("subject")).alias("thread"), "year", "month")
    return _count(rows.where(F.col("thread") != ""), "thread", "year", "month")


def count_by_recipient_count(messages: DataFrame) -> DataFrame:
    """Messages by how many To entries they carry (a NULL list counts as 0)."""
    n = F.coalesce(F.size("recipients"), F.lit(0))
    return _count(messages.select(F.when(F.col("recipients").isNull(), 0).otherwise(n)
                                  .cast("int").alias("recipient_count")), "recipient_count")


def thread_summary(messages: DataFrame) -> DataFrame:
    """Per thread: length, distinct senders, bytes, first and last sending time."""
    rows = (messages.select("sender", "size_bytes", "sent_at",
                            thread_of(F.col("subject")).alias("thread"))
            .where(F.col("thread") != ""))
    return rows.groupBy("thread").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("sender").alias("senders"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"))


def sender_span(messages: DataFrame) -> DataFrame:
    """Per sender: messages, first and last sending time, distinct UTC days active."""
    rows = messages.where(F.col("sender").isNotNull()).select(
        "sender", "sent_at", calendar_parts(F.col("sent_at"), "UTC")["date"].alias("_day"))
    return rows.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.countDistinct("_day").alias("active_days"))


def duplicate_copies(messages: DataFrame) -> DataFrame:
    """Message-IDs stored more than once: copies, distinct row ids, distinct (person, folder).

    Most messages are stored once. They are dropped by a plain count, before the distinct
    counts expand every remaining row.
    """
    rows = messages.where(F.col("message_id").isNotNull()).select("message_id", "id", "person", "folder")
    repeated = _count(rows, "message_id").where(F.col("n") >= 2)
    return rows.join(repeated, "message_id", "left_semi").groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct(F.struct("person", "folder")).alias("folders"))
