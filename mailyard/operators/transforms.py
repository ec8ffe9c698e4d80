"""Table transforms: DataFrame -> DataFrame steps shared by the jobs.

``files -> mails``: :func:`label_mailboxes`, :func:`current_versions`, :func:`drop_empty`.
``mails -> messages``: :func:`parse_messages`.
``messages -> + columns``: :func:`explode_recipients`, :func:`with_calendar`,
:func:`with_thread`, :func:`with_size_bucket`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions import addresses, dates, headers, subjects
from mailyard.functions.calendar import calendar_parts
from mailyard.operators.marks import mark_table, may_be_marked


def path_labels(path: Column) -> tuple[Column, Column]:
    """(person, folder): the third-last and second-last '/'-separated segments of a path.

    Empty segments are ignored, so nested folders shift the labels
    ('maildir/ann/projects/q4/7.' gives person 'projects', folder 'q4'). NULL where the
    path has too few segments.
    """
    segments = F.filter(F.split(path, "/"), lambda s: s != F.lit(""))
    return F.try_element_at(segments, F.lit(-3)), F.try_element_at(segments, F.lit(-2))


def label_mailboxes(files: DataFrame) -> DataFrame:
    """Label every listed file with its mailbox person and folder, taken from the end of its path."""
    person, folder = path_labels(F.col("path"))
    return files.select("path", person.alias("person"), folder.alias("folder"))


def drop_empty(files: DataFrame) -> DataFrame:
    """Keep files that hold at least one byte; whitespace-only files stay. Nothing is deduplicated."""
    return files.where(F.octet_length("raw") > 0)


def current_versions(files: DataFrame, *groups: str) -> DataFrame:
    """One row per listed path: its current version.

    A path listed more than once (a re-listing or a later rewrite) keeps the row with
    the greatest ``modified_at``, then the greater ``length``, then the bytewise greater
    ``raw``. The window shuffles once by path; Spark pushes the ``rank = 1`` limit
    below the shuffle, so only one candidate per path and task crosses the network.
    ``groups`` names columns that are functions of the path (such as a hash bucket of
    it): the window then also partitions by them, so input already hash-partitioned by
    those columns is not shuffled again.
    """
    by_path = Window.partitionBy(*groups, "path").orderBy(
        F.col("modified_at").desc_nulls_last(), F.col("length").desc_nulls_last(),
        F.col("raw").desc_nulls_last())
    return (files.withColumn("_rank", F.row_number().over(by_path))
            .where(F.col("_rank") == 1).drop("_rank"))


def current_files(files: DataFrame) -> DataFrame:
    """:func:`current_versions` that only moves the bytes of paths listed several times.

    Repeated paths are found from the paths alone. A broadcast bit table of fixed size stands
    for them and picks their rows where they lie; it may take a few single files along.
    """
    repeated = files.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = may_be_marked(mark_table(repeated.select(F.xxhash64("path").alias("key")), "key"), F.xxhash64("path"))
    return files.where(~several).unionByName(current_versions(files.where(several)))


def mails_from_files(files: DataFrame) -> DataFrame:
    """Mail table rows from a directory listing: current, non-empty versions, labelled.

    ``id`` is the hex SHA-256 of the path, so a rerun over the same listing writes the
    same ids. Only files whose path is listed several times are shuffled.
    """
    person, folder = path_labels(F.col("path"))
    current = current_files(files.select("path", "modified_at", "length", "raw"))
    return (current.where(F.octet_length("raw") > 0)
            .select(F.sha2("path", 256).alias("id"), "path",
                    person.alias("person"), folder.alias("folder"), "raw"))


# The headers the parser reads; names ignore case.
PARSED_HEADERS = ["message-id", "from", "sender", "to", "subject", "date"]


def parse_messages(mails: DataFrame) -> DataFrame:
    """Typed header columns from raw mail: one row per mail with a non-empty raw message.

    Reads ``id, person, folder, raw``. The header block ends at the first empty line;
    folded lines are joined; header names ignore case. ``sender`` is the first From
    (else Sender) address as ``addr`` or ``Name <addr>``; ``recipients`` every To
    entry in order, reduced to the bare address; ``subject`` decoded; ``sent_at`` the
    Date header's instant; ``size_bytes`` the bytes after the header block.
    """
    return parse_with_diagnostics(mails).drop("to_headers")


def parse_with_diagnostics(mails: DataFrame) -> DataFrame:
    """:func:`parse_messages` plus ``to_headers``, the number of To headers present."""
    windows = (mails.where(F.octet_length("raw") > 0)
               .select("id", "person", "folder", "raw",
                       headers.header_window(F.col("raw")).alias("_window")))
    located = windows.select("id", "person", "folder", "raw", "_window",
                             headers.header_end(F.col("_window")).alias("_end"))
    split = located.select("id", "person", "folder", headers.split_at(
        F.col("raw"), F.col("_window"), F.col("_end")).alias("_parts"))
    block = split.select(
        "id", "person", "folder",
        headers.header_block(F.col("_parts")).alias("_header"),
        headers.content_size(F.col("_parts")).alias("size_bytes"))
    lines = block.select("id", "person", "folder", "size_bytes", headers.header_lines(
        F.col("_header"), PARSED_HEADERS).alias("_lines"))
    h = F.col("_lines")
    fields = lines.select(
        "id", "person", "folder",
        F.get(headers.values_of(h, "message-id"), 0).alias("_message_id"),
        addresses.mailbox_source(headers.values_of(h, "from"),
                                 headers.values_of(h, "sender")).alias("_source"),
        headers.values_of(h, "to").alias("_to"),
        F.get(headers.values_of(h, "subject"), 0).alias("_subject"),
        dates.date_fields(F.get(headers.values_of(h, "date"), 0)).alias("_date"),
        "size_bytes")
    # Each step below reads the columns of the step before, so every regular expression
    # runs once per message even where its result is used several times.
    lists = fields.select(
        "id", "person", "folder", "_message_id", "_subject", "_date", "size_bytes",
        addresses.is_well_formed(F.col("_source")).alias("_source_ok"),
        F.get(addresses.entries(F.col("_source")), 0).alias("_first"),
        F.size("_to").alias("to_headers"),
        F.array_join("_to", ",").alias("_to_list"))
    name, addr = addresses.mailbox_parts(F.col("_first"))
    checked = lists.select(
        "id", "person", "folder", "_message_id", "_subject", "_date", "size_bytes",
        "_source_ok", name.alias("_name"), addr.alias("_addr"), "to_headers",
        (addresses.is_well_formed(F.col("_to_list")) & (F.col("to_headers") > 0)).alias("_to_ok"),
        addresses.entries(F.col("_to_list")).alias("_to_entries"))
    parsed = checked.select(
        "id", "person", "folder",
        headers.java_trim(F.col("_message_id")).alias("message_id"),
        F.when(F.col("_source_ok"), addresses.render_parts(F.col("_name"), F.col("_addr"))).alias("sender"),
        F.when(F.col("_to_ok"), F.transform("_to_entries", addresses.recipient_address))
        .otherwise(F.array().cast("array<string>")).alias("recipients"),
        subjects.decode_encoded_words(F.col("_subject")).alias("subject"),
        dates.instant_from_fields(F.col("_date")).alias("sent_at"),
        "size_bytes",
        "to_headers")
    # Counting parsed messages here also fences the parse off from the optimizer's
    # filter pushdown: a later filter such as "sender IS NOT NULL" would otherwise be
    # rewritten in terms of the raw bytes and run the whole parse a second time.
    return parsed.observe(f"parse_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("parsed_messages"))


# Address headers that name receivers of a message.
RECEIVER_HEADERS = ["to", "cc", "bcc"]


def copy_recipients(mails: DataFrame) -> DataFrame:
    """(id, kind, recipient): every To, Cc and Bcc entry of each raw mail, in header order.

    ``kind`` is 'to', 'cc' or 'bcc'. Each header kind follows the To rule of
    :func:`parse_messages`: all headers of that kind are joined, entries are reduced
    to the bare address and repeats stay, and a list that is not well formed gives no
    entries of that kind. Only the header block is read, in one pass for all three.
    """
    windows = mails.where(F.octet_length("raw") > 0).select(
        "id", "raw", headers.header_window(F.col("raw")).alias("_window"))
    split = windows.select("id", headers.split_at(
        F.col("raw"), F.col("_window"), headers.header_end(F.col("_window"))).alias("_parts"))
    lines = split.select("id", headers.header_lines(
        headers.header_block(F.col("_parts")), RECEIVER_HEADERS).alias("_lines"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), addresses.recipient_list(
        headers.values_of(F.col("_lines"), kind)).alias("entries")) for kind in RECEIVER_HEADERS])
    per_kind = lines.select("id", F.explode(kinds).alias("_kind"))
    return per_kind.select("id", F.col("_kind.kind").alias("kind"),
                           F.explode("_kind.entries").alias("recipient"))


def explode_recipients(messages: DataFrame) -> DataFrame:
    """One row per To entry (repeats kept); messages without recipients give no row."""
    return messages.select("id", "sender", "sent_at", F.explode("recipients").alias("recipient"))


def with_calendar(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add year, month, day, date, day_of_week (1 = Sunday) and hour of ``sent_at`` in ``tz``."""
    parts = calendar_parts(F.col("sent_at"), tz)
    return messages.select("*", *[c.alias(name) for name, c in parts.items()])


def with_thread(messages: DataFrame) -> DataFrame:
    """Add ``thread``: the subject without leading 'Re:' and '[tag]' pieces, trimmed."""
    return messages.withColumn("thread", subjects.thread_of(F.col("subject")))


def size_bucket(size_bytes: Column, width_kb: int = 20) -> Column:
    """Lower edge in KiB of the ``width_kb`` interval holding ``size_bytes``."""
    return (F.floor(size_bytes / F.lit(width_kb * 1024)) * F.lit(width_kb)).cast("long")


def with_size_bucket(messages: DataFrame, width_kb: int = 20) -> DataFrame:
    """Add ``size_kb``: 0 to 20,479 bytes give 0, 20,480 to 40,959 give 20 (for width 20)."""
    return messages.withColumn("size_kb", size_bucket(F.col("size_bytes"), width_kb))
