"""Jobs over the stored mail table: parsing it and the seven key/count statistics jobs.

Every job reads the raw ``mail_rows`` table, parses the headers it needs inside the
same Spark job and counts. The ``(spark, base_dir)`` functions return the result;
:func:`run_job` also writes it as ``key<TAB>count`` lines. To run many statistics over
one archive, parse once with :func:`store_messages` and run the statistics on the
stored table instead (see :mod:`mailyard.plans.archive`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard import schema
from mailyard.operators import keyed, quality, search, sharing, statistics, topics, transforms
from mailyard.session import materialize, scratch_path, stored
from mailyard.sinks import write_counts, write_table
from mailyard.sources import tables


def read_mail_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored mail table without rows that hold no raw message."""
    return tables.read_mail_table(spark, tables.table_path(base, "mail_rows"))


def parsed_mail_table(spark: SparkSession, base: str) -> DataFrame:
    """Typed header columns for every stored mail with a non-empty raw message (not stored)."""
    return transforms.parse_messages(read_mail_table(spark, base))


def parse_mail_table(spark: SparkSession, base: str) -> DataFrame:
    """Parse the folder's stored mail table once, store the typed messages table in a fresh
    folder below the checkpoint folder, and read it back."""
    return store_messages(spark, tables.table_path(base, "mail_rows"), scratch_path(spark, "messages"))


def count_received_with_copies(spark: SparkSession, base: str) -> DataFrame:
    """To, Cc and Bcc entries per address over the stored mail table, read from raw headers."""
    return statistics.count_received_with_copies(
        transforms.copy_recipients(read_mail_table(spark, base)))


def store_messages(spark: SparkSession, mail_table: str, target: str) -> DataFrame:
    """Parse a stored mail table once and write the typed ``messages`` table to ``target``."""
    parsed = transforms.parse_messages(tables.read_mail_table(spark, mail_table))
    write_table(parsed, target)
    return spark.read.parquet(target)


def _written_job(spark: SparkSession, base: str, job: str, *options) -> DataFrame:
    """Run one statistics job over the folder's stored mail table: parse, count, store the
    (key, n) rows, write them as sorted key/count lines to a fresh folder below the
    checkpoint folder (failing rather than overwriting) and return the rows."""
    statistic, numeric = JOBS[job]
    counts = materialize(statistic(parsed_mail_table(spark, base), *options))
    write_counts(counts, scratch_path(spark, job), numeric_keys=numeric)
    return counts


def msg_by_size(spark: SparkSession, base: str) -> DataFrame:
    return _written_job(spark, base, "msgBySize")


def msg_thread_length(spark: SparkSession, base: str) -> DataFrame:
    return _written_job(spark, base, "msgThreadLength")


def msg_by_time_period(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return _written_job(spark, base, "msgByTimePeriod", tz)


def msg_sent_by_person(spark: SparkSession, base: str) -> DataFrame:
    return _written_job(spark, base, "msgSentByPerson")


def msg_received(spark: SparkSession, base: str) -> DataFrame:
    return _written_job(spark, base, "msgReceived")


def msg_sent_by_person_by_year(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return _written_job(spark, base, "msgSentByPersonGroupedByYear", tz)


def msg_received_by_person_by_year(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return _written_job(spark, base, "msgReceivedByPersonGroupedByYear", tz)


# Job name -> (keyed statistic over parsed messages, whether its keys sort as numbers).
JOBS = {
    "msgBySize": (keyed.size_keys, True),
    "msgThreadLength": (keyed.thread_keys, False),
    "msgByTimePeriod": (keyed.time_keys, False),
    "msgSentByPerson": (keyed.sent_keys, False),
    "msgReceived": (keyed.received_keys, False),
    "msgSentByPersonGroupedByYear": (keyed.sent_period_keys, False),
    "msgReceivedByPersonGroupedByYear": (keyed.received_period_keys, False),
}


def run_job(spark: SparkSession, job: str, mail_table: str, output: str) -> None:
    """Run one statistics job over a stored mail table and write its key/count lines.

    Fails rather than overwrite an existing ``output``.
    """
    statistic, numeric = JOBS[job]
    parsed = transforms.parse_messages(tables.read_mail_table(spark, mail_table))
    write_counts(statistic(parsed), output, numeric_keys=numeric)


def search_index(spark: SparkSession, base: str) -> DataFrame:
    """Index the words of the folder's stored mail in a fresh folder below the checkpoint folder
    and read the index back."""
    target = scratch_path(spark, "search_index")
    search.write_index(search.message_words(read_mail_table(spark, base)), target)
    return spark.read.schema(search.INDEX).parquet(target).drop("shelf")


def export_mbox(spark: SparkSession, base: str) -> DataFrame:
    """Write the folder's stored mail as mbox files below the checkpoint folder; returns their entries."""
    entries = stored(sharing.mbox_entries(read_mail_table(spark, base)), "mbox_entries")
    sharing.write_mbox(entries, scratch_path(spark, "export")).count()
    return entries


def mail_topics(spark: SparkSession, base: str) -> DataFrame:
    """Topics in the folder's stored mail and their share of each month."""
    return topics.mail_topics(read_mail_table(spark, base))


def quarantine_unparsed(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine the folder's stored mail table: writes the quarantined (id, reason) rows
    and the remaining parsed messages to two fresh tables and reads the first back."""
    root = scratch_path(spark, "quarantine")
    run_quarantine(spark, tables.table_path(base, "mail_rows"), f"{root}/quarantined", f"{root}/messages")
    return spark.read.parquet(f"{root}/quarantined")


def run_quarantine(spark: SparkSession, mail_table: str, quarantine_target: str,
                   messages_target: str) -> None:
    """Write quarantined (id, reason) rows and the remaining parsed messages to two tables.

    The raw mail is parsed once: the parsed rows with their reasons are staged below
    the checkpoint folder, and both tables are written from the staged rows.
    """
    mails = spark.read.schema(schema.MAIL_ROWS).parquet(mail_table)
    staged = scratch_path(spark, "parsed_with_reasons")
    write_table(quality.with_reasons(mails), staged)
    parsed = spark.read.parquet(staged)
    write_table(quality.reasons_from_parsed(mails, parsed), quarantine_target)
    write_table(quality.usable_from_parsed(parsed), messages_target)
