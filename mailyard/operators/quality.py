"""Validating the stored mail table: rows whose raw message or key headers cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.transforms import parse_with_diagnostics

REASONS = ["no_raw", "no_sender", "no_date", "bad_recipients"]


def with_reasons(mails: DataFrame) -> DataFrame:
    """Parsed rows plus ``reasons``: the problems found, an empty array for usable mail."""
    parsed = parse_with_diagnostics(mails)
    problems = F.array(
        F.when(F.col("sender").isNull(), F.lit("no_sender")),
        F.when(F.col("sent_at").isNull(), F.lit("no_date")),
        F.when((F.col("to_headers") > 0) & (F.size("recipients") == 0), F.lit("bad_recipients")))
    return parsed.withColumn("reasons", F.filter(problems, lambda r: r.isNotNull()))


def quarantine_reasons(mails: DataFrame) -> DataFrame:
    """One (id, reason) row per problem: 'no_raw' alone when raw is NULL or empty;
    otherwise any of 'no_sender', 'no_date' and 'bad_recipients' (a To header present
    but no usable recipient). Rows without problems do not appear."""
    no_raw = (mails.where(F.col("raw").isNull() | (F.octet_length("raw") == 0))
              .select("id", F.lit("no_raw").alias("reason")))
    parsed = with_reasons(mails).select("id", F.explode("reasons").alias("reason"))
    return no_raw.unionByName(parsed)


def reasons_from_parsed(mails: DataFrame, parsed: DataFrame) -> DataFrame:
    """The rows of :func:`quarantine_reasons` from ``parsed = with_reasons(mails)``, stored.

    The parse keeps one row per mail with a non-empty raw message, so the 'no_raw' rows
    are the mail ids missing from ``parsed`` (ids are unique in a mail table); finding
    them reads only the id column instead of the raw bytes again.
    """
    no_raw = (mails.select("id").join(parsed.select("id"), "id", "left_anti")
              .select("id", F.lit("no_raw").alias("reason")))
    return no_raw.unionByName(parsed.select("id", F.explode("reasons").alias("reason")))


def usable_messages(mails: DataFrame) -> DataFrame:
    """Parsed messages with none of the quarantine reasons, in the ``messages`` schema."""
    return usable_from_parsed(with_reasons(mails))


def usable_from_parsed(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`usable_messages` from ``parsed = with_reasons(mails)``."""
    return parsed.where(F.size("reasons") == 0).drop("reasons", "to_headers")
