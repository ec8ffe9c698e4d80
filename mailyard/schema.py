"""Declared schemas of the archive tables.

Every table is read with its schema declared, so nothing is inferred and a table
written with other types fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A directory tree as listed: one row per file.
MAIL_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("raw", T.BinaryType(), True),
])

# mbox archives: one row per mbox file, many messages per file.
MBOX_FILES = MAIL_FILES

# The stored mail table: one row per imported message, raw bytes untouched.
MAIL_ROWS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("person", T.StringType(), True),
    T.StructField("folder", T.StringType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("raw", T.BinaryType(), True),
    T.StructField("imported_at", T.TimestampType(), True),
])

# Typed header columns, parsed once from the raw mail and stored for all statistics.
MESSAGES = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("person", T.StringType(), True),
    T.StructField("folder", T.StringType(), True),
    T.StructField("message_id", T.StringType(), True),
    T.StructField("sender", T.StringType(), True),
    T.StructField("recipients", T.ArrayType(T.StringType(), True), True),
    T.StructField("subject", T.StringType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
])

# Typed header columns with the headers that say which message a reply answers.
THREADED_MESSAGES = T.StructType([
    T.StructField("msg_key", T.LongType(), False),
    T.StructField("person", T.StringType(), True),
    T.StructField("folder", T.StringType(), True),
    T.StructField("message_id", T.StringType(), True),
    T.StructField("in_reply_to", T.StringType(), True),
    T.StructField("reference_ids", T.ArrayType(T.StringType(), True), True),
    T.StructField("sender", T.StringType(), True),
    T.StructField("recipients", T.ArrayType(T.StringType(), True), True),
    T.StructField("subject", T.StringType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("size_bytes", T.LongType(), True),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]

# Table name -> declared schema, for the tables an archive folder holds.
TABLES = {
    "mail_files": MAIL_FILES,
    "mbox_files": MBOX_FILES,
    "mail_rows": MAIL_ROWS,
    "parsed_messages": MESSAGES,
    "threaded_messages": THREADED_MESSAGES,
}
