"""A full-text index of stored mail: which messages hold a word, and how often.

The index is an inverted one: one row per word and message. It is stored on shelves, by a
hash of the word, and each shelf's files are in word order. Looking up a word opens one
shelf and reads the few row groups that may hold it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from email import message_from_bytes
from email.message import Message

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions import headers, subjects

SHELVES = 64
WORD = r"[\p{L}\p{M}\p{Nd}]+"
INDEX = "word string, id string, n long, shelf int"

_HEADER_END = re.compile(rb"(?:\A|\r?\n)\r?\n")
_CONTENT_HEADER = re.compile(rb"^content-[a-z-]+:[^\n]*\n?(?:[ \t][^\n]*\n?)*", re.IGNORECASE | re.MULTILINE)


def _plain_texts(part: Message) -> Iterator[str]:
    """Every text/plain content of a message, decoded; attachments and attached messages are left out."""
    if part.get_content_maintype() == "multipart":
        if part.is_multipart():
            for inner in part.get_payload():
                yield from _plain_texts(inner)
    elif part.get_content_type() == "text/plain" and part.get_content_disposition() != "attachment":
        data = part.get_payload(decode=True) or b""
        try:
            yield data.decode(part.get_content_charset("utf-8"), "replace")
        except (LookupError, ValueError):
            yield data.decode("utf-8", "replace")


def body_text(raw: bytes) -> str:
    """The plain text of a raw message's body, transfer encodings undone, one part after the other."""
    end = _HEADER_END.search(raw)
    if not end:
        return ""
    # Only headers about the content matter, and a broken one among the others must not end the block.
    lines = [line.rstrip(b"\r\n") for line in _CONTENT_HEADER.findall(raw[:end.start()])]
    return "\n".join(_plain_texts(message_from_bytes(b"\n".join([*lines, b"", raw[end.end():]]))))


def _bodies(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            # Lone surrogates can't be stored as UTF-8; like other undecodable bytes they separate words.
            texts = [body_text(raw.as_py()).encode("utf-8", "replace").decode() for raw in part.column("raw")]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def body_texts(mails: DataFrame) -> DataFrame:
    """(id, text): the plain text of each raw mail's body."""
    return mails.where(F.octet_length("raw") > 0).select("id", "raw").mapInArrow(_bodies, "id string, text string")


def message_words(mails: DataFrame) -> DataFrame:
    """(word, id, n): how often each word occurs in the subject and plain text of each raw mail.

    Words are runs of letters, combining marks and digits in lower case. ``mails`` holds ``id``
    and ``raw``; rows without a raw message have no words.
    """
    mails = mails.where(F.octet_length("raw") > 0).select("id", "raw")
    located = mails.select("id", "raw", headers.header_window(F.col("raw")).alias("_window"))
    parts = located.select("id", headers.split_at(
        F.col("raw"), F.col("_window"), headers.header_end(F.col("_window"))).alias("_parts"))
    lines = parts.select("id", headers.header_lines(headers.header_block(F.col("_parts")), ["subject"]).alias("_lines"))
    subject = lines.select("id", F.get(headers.values_of(F.col("_lines"), "subject"), 0).alias("text")) \
        .select("id", subjects.decode_encoded_words(F.col("text")).alias("text"))
    texts = subject.unionByName(body_texts(mails))
    words = texts.select("id", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)).alias("word"))
    # Counted only where all rows of a word and message meet: before that few rows merge, and a
    # task would hold the words of all its mail.
    return words.repartition("word", "id").groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"))


def write_index(words: DataFrame, target: str) -> None:
    """Store :func:`message_words` rows as an index. A very common word is spread over several files."""
    shelf = (F.crc32("word") % SHELVES).cast("int")
    words.withColumn("shelf", shelf).repartitionByRange("shelf", "word", "id") \
        .sortWithinPartitions("shelf", "word", "id").write.partitionBy("shelf").parquet(target)


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """(word, id, n) of the messages that hold ``word``, in any case."""
    shelf = spark.range(1).select((F.crc32(F.lower(F.lit(word))) % SHELVES).cast("int")).first()[0]
    return spark.read.schema(INDEX).parquet(index).where(
        (F.col("shelf") == shelf) & (F.col("word") == F.lower(F.lit(word)))).drop("shelf")
