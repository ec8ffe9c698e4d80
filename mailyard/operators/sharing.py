"""Copies of an archive for others: mbox files for other mail programs, and messages without names."""

from __future__ import annotations

import re
import secrets
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.addresses import bare_address, mail_address
from mailyard.functions.calendar import MONTH_LABELS, WEEKDAY_NAMES, wall_clock
from mailyard.functions.subjects import thread_of
from mailyard.operators.order import placed
from mailyard.operators.transforms import parse_messages

_BLOCK_BYTES = 64


def _envelope_time(instant: Column) -> Column:
    """An instant in UTC as envelope lines write it: 'Mon May  7 09:05:00 2001'."""
    clock = wall_clock(instant)
    weekdays = F.array(*(F.lit(name[:3]) for name in WEEKDAY_NAMES))
    months = F.array(*(F.lit(name) for name in MONTH_LABELS))
    return F.format_string(
        "%s %s %2d %02d:%02d:%02d %04d", F.element_at(weekdays, F.dayofweek(clock)), F.element_at(months, F.month(clock)),
        F.dayofmonth(clock), F.hour(clock), F.minute(clock), F.second(clock), F.year(clock))


def mbox_entries(mails: DataFrame) -> DataFrame:
    """(path, position, id, entry): stored mail as the entries of one mbox file per mailbox folder.

    ``mails`` has the columns of the stored mail table. Entries stand in order of the time sent,
    undated ones last. Each begins with an envelope line; lines of the message that look like one
    get a '>' in front, so that readers can tell them apart. Only ids and headers are put in
    order, and the messages join them once.
    """
    path = F.concat(F.lit("mbox/"), "person", F.lit("/"), "folder", F.lit("/mail.mbox"))
    parsed = parse_messages(mails).select(path.alias("path"), "id", "sender", "sent_at")
    order = placed(parsed, "path", F.col("sent_at").isNull(), F.col("sent_at"), F.col("id"))
    address = bare_address(F.col("sender"))
    known = address.isNotNull() & (address != "") & ~address.rlike(r"(?U)\s")
    envelope = F.concat(F.lit("From "), F.when(known, address).otherwise("MAILER-DAEMON"), F.lit(" "),
                        _envelope_time(F.coalesce("sent_at", "imported_at")), F.lit("\n"))
    # In this character set every byte is one character.
    quoted = F.regexp_replace(F.decode("raw", "ISO-8859-1"), r"(?<![^\n])(>*+From )", ">$1")
    return order.join(mails.select("id", "raw", "imported_at"), "id").select(
        "path", (F.col("place") + 1).alias("position"), "id",
        F.concat(F.encode(envelope, "UTF-8"), F.encode(quoted, "ISO-8859-1")).alias("entry"))


def _file_name(path: str) -> str:
    """``path`` with the folder names that mean something else to a file system written differently."""
    special = {"": "%", ".": "%2E", "..": "%2E%2E"}
    return "/".join(special.get(part, part) for part in path.split("/"))


def write_mbox(entries: DataFrame, target: str) -> DataFrame:
    """Write :func:`mbox_entries` rows as files below ``target``; returns (path, entries) of what was written.

    A file is written from start to end by one task, which holds a few entries at a time. It
    gets its name once it is whole, so a task that starts again leaves no half file behind.
    """
    target = re.sub(r"^file:/+", "/", target.rstrip("/"))

    def write(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from mailyard.sources.maildir import _filesystem
        filesystem, root = _filesystem(target)
        current, handle, unfinished, written = None, None, "", 0

        def finish() -> pa.RecordBatch:
            handle.close()
            filesystem.move(unfinished, f"{root}/{_file_name(current)}")
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([written])], ["path", "entries"])

        for batch in source:
            for path, entry in zip(batch.column("path"), batch.column("entry")):
                if path.as_py() != current:
                    if handle:
                        yield finish()
                    current, written = path.as_py(), 0
                    name = f"{root}/{_file_name(current)}"
                    filesystem.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    unfinished = f"{name}.{uuid.uuid4().hex}"
                    handle = filesystem.open_output_stream(unfinished)
                if written:
                    handle.write(b"\n")
                handle.write(entry.as_buffer())
                written += 1
        if handle:
            yield finish()

    return entries.select("path", "position", "entry").repartition("path").sortWithinPartitions("path", "position") \
        .mapInArrow(write, "path string, entries long")


def pseudonym(text: Column, kind: str, secret: bytes) -> Column:
    """A lasting name for ``text`` that only holders of ``secret`` can check a guess against (HMAC-SHA-256).

    Texts of different ``kind`` get different names. NULL stays NULL and an empty text empty.
    """
    key = secret.ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.encode(F.concat(F.lit(f"{kind}:"), text), "UTF-8")), 256))
    return F.when(text == "", text).otherwise(F.left(F.sha2(F.concat(outer, first), 256), F.lit(32)))


def shareable_archive(messages: DataFrame, secret: bytes | None = None) -> DataFrame:
    """``messages`` with pseudonyms for people, mailboxes, ids and subjects; times and sizes stay.

    Spellings of one address share a pseudonym, as do the subjects of one thread, so statistics
    give the same numbers under new names. ``secret`` has at most 64 bytes, and the same one
    gives the same pseudonyms over any mail. Without one, a fresh secret is drawn and forgotten.
    Spark's query plans and event logs hold values made from the secret: don't share those.
    """
    secret = secrets.token_bytes(32) if secret is None else secret
    if not 16 <= len(secret) <= _BLOCK_BYTES:
        raise ValueError(f"the secret must have 16 to {_BLOCK_BYTES} bytes")

    def person(text: Column) -> Column:
        return pseudonym(mail_address(text), "address", secret)

    thread = F.when(F.col("subject").isNotNull(), thread_of(F.col("subject")))
    return messages.select(
        *(pseudonym(F.col(name), name, secret).alias(name) for name in ("id", "person", "folder", "message_id")),
        person(F.col("sender")).alias("sender"), F.transform("recipients", person).alias("recipients"),
        pseudonym(thread, "subject", secret).alias("subject"), "sent_at", "size_bytes")
