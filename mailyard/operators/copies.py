"""Comparing and merging mail that is kept in several places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.operators.transforms import current_files, mails_from_files

def message_key(raw: Column) -> Column:
    """SHA-256 of a message's bytes, whatever its line ends and however many end it."""
    text = F.rtrim(F.replace(F.decode(raw, "ISO-8859-1"), F.lit("\r\n"), F.lit("\n")), F.lit("\n"))
    return F.sha2(F.encode(text, "ISO-8859-1"), 256)


def all_copies(files: DataFrame, mail_rows: DataFrame, mbox_messages: DataFrame) -> DataFrame:
    """(message_key, source, location, person, folder, raw): every copy of every message in three sources.

    ``files`` is a directory listing, of which each path's current version counts, ``mail_rows``
    a stored mail table and ``mbox_messages`` the messages of mbox archives. ``location`` is
    the path, the row's id, or the mbox path with the message's position.
    """
    tree = mails_from_files(files).select(F.lit("tree").alias("source"), F.col("path").alias("location"), "person", "folder", "raw")
    table = mail_rows.where(F.octet_length("raw") > 0).select(
        F.lit("table").alias("source"), F.col("id").alias("location"), "person", "folder", "raw")
    boxes = mbox_messages.where(F.octet_length("raw") > 0).select(
        F.lit("mbox").alias("source"), F.concat_ws("#", "path", F.col("position").cast("string")).alias("location"),
        "person", "folder", "raw")
    copies = tree.unionByName(table).unionByName(boxes)
    return copies.select(message_key(F.col("raw")).alias("message_key"), "*")


def single_copies(copies: DataFrame) -> DataFrame:
    """(message_key, tree_copies, table_copies, mbox_copies, raw): each message of :func:`all_copies` once.

    A task drops the copies that it holds itself before it passes any bytes on.
    """
    number = lambda source: F.count_if(F.col("source") == source).alias(f"{source}_copies")
    return copies.groupBy("message_key").agg(number("tree"), number("table"), number("mbox"), F.any_value("raw").alias("raw"))


def verify_import(files: DataFrame, mail_rows: DataFrame) -> DataFrame:
    """(path, listed_bytes, stored_rows, matching_rows, status): a mail table checked against a listing.

    The first that applies: 'deleted' (no longer listed), 'empty' (never imported), 'missing'
    (not stored), 'outdated' (only other versions are stored), 'repeated' (stored several
    times), 'ok'. Bytes are compared by their digests, which are all that the join moves.
    """
    current = current_files(files.select("path", "modified_at", "length", "raw")).select(
        "path", F.coalesce("length", F.lit(0)).alias("listed_bytes"), F.sha2("raw", 256).alias("current"))
    rows = mail_rows.where("path is not null").groupBy("path", F.sha2("raw", 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = current.join(rows, "path", "full").groupBy("path").agg(
        F.max("listed_bytes").alias("listed_bytes"), F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.sum(F.when(F.col("digest") == F.col("current"), F.col("n"))), F.lit(0)).alias("matching_rows"))
    status = (F.when(F.col("listed_bytes").isNull(), "deleted").when(F.col("listed_bytes") == 0, "empty")
              .when(F.col("stored_rows") == 0, "missing").when(F.col("matching_rows") == 0, "outdated")
              .when(F.col("stored_rows") > 1, "repeated").otherwise("ok"))
    return joined.withColumn("status", status)
