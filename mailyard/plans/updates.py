"""Statistics kept up to date import by import.

Each update parses only mail that none has counted yet and stores its counts as a part of
their own. The seven jobs all count, so the sum of the parts equals one count over all mail,
however the mail was divided.

An update is written to a folder of its own and becomes valid by one entry in the log of
updates. A stop before that entry leaves nothing that counts; after it, the mail's ids keep
a repeated update from counting anything again. One update runs at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard import schema
from mailyard.operators import keyed, transforms
from mailyard.session import scratch_path, stored, table_exists
from mailyard.sources import tables

# Name of a count -> the statistic over parsed messages that gives its (key, n) rows.
STATISTICS = {
    "msg_by_size": keyed.size_keys,
    "msg_thread_length": keyed.thread_keys,
    "msg_by_time_period": keyed.time_keys,
    "msg_sent_by_person": keyed.sent_keys,
    "msg_received": keyed.received_keys,
    "msg_sent_by_person_by_year": keyed.sent_period_keys,
    "msg_received_by_person_by_year": keyed.received_period_keys,
}
LOG = "update string, replaces array<string>"
COUNTS = "job string, key string, n long"


def _valid_updates(spark: SparkSession, state: str) -> list[str]:
    """Names of the updates that count: those in the log that no later entry replaces."""
    if not table_exists(spark, f"{state}/log"):
        return []
    entries = spark.read.schema(LOG).parquet(f"{state}/log").collect()
    replaced = {name for entry in entries for name in entry["replaces"]}
    return sorted({entry["update"] for entry in entries} - replaced)


def _parts(spark: SparkSession, state: str, kind: str, columns: str) -> DataFrame:
    paths = [f"{state}/{name}/{kind}" for name in _valid_updates(spark, state)]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def _commit(spark: SparkSession, state: str, name: str, replaces: list[str]) -> None:
    spark.createDataFrame([(name, replaces)], LOG).coalesce(1).write.mode("append").parquet(f"{state}/log")


def add_mail(mail_rows: DataFrame, state: str) -> int:
    """Count the rows of ``mail_rows`` that no earlier update has counted; returns their number.

    ``mail_rows`` has the columns of the stored mail table with a unique ``id`` per row.
    Already counted ids are found from the ids alone. Raw mail is joined with them only where
    a batch mixes counted and new rows.
    """
    spark = mail_rows.sparkSession
    counted = _parts(spark, state, "ids", "id string")
    fresh = stored(mail_rows.select("id").join(counted, "id", "left_anti"), "fresh_ids")
    count = fresh.count()
    if not count:
        return 0
    mails = mail_rows if count == mail_rows.count() else mail_rows.join(fresh, "id", "left_semi")
    parsed = stored(transforms.parse_messages(mails.where("raw is not null")), "update_messages")
    name = f"update-{uuid.uuid4().hex}"
    fresh.write.parquet(f"{state}/{name}/ids")
    counts = None
    for job, statistic in STATISTICS.items():
        rows = statistic(parsed).select(F.lit(job).alias("job"), "key", "n")
        counts = rows if counts is None else counts.unionByName(rows)
    counts.write.parquet(f"{state}/{name}/counts")
    _commit(spark, state, name, [])
    return count


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """(job, key, n) over all mail counted so far."""
    return _parts(spark, state, "counts", COUNTS).groupBy("job", "key").agg(F.sum("n").alias("n"))


def compact_updates(spark: SparkSession, state: str) -> None:
    """Merge the stored parts into one, which replaces them by a single entry in the log.

    The old parts' files stay until the owner of the folder removes them.
    """
    names = _valid_updates(spark, state)
    if len(names) < 2:
        return
    merged = f"merged-{uuid.uuid4().hex}"
    _parts(spark, state, "ids", "id string").write.parquet(f"{state}/{merged}/ids")
    current_counts(spark, state).write.parquet(f"{state}/{merged}/counts")
    _commit(spark, state, merged, names)


def add_import_runs(mail_rows: DataFrame, state: str) -> None:
    """One update per UTC day of ``imported_at``, oldest first; rows without it come last."""
    day = F.floor(F.unix_seconds("imported_at") / 86400).alias("day")
    days = [row.day for row in mail_rows.select(day).distinct().orderBy(F.col("day").asc_nulls_last()).collect()]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for number in days:
        if number is None:
            batch = mail_rows.where("imported_at is null")
        else:  # a range on the plain column reaches the Parquet reader
            start, end = (epoch + timedelta(days=number + i) for i in (0, 1))
            batch = mail_rows.where((F.col("imported_at") >= F.lit(start)) & (F.col("imported_at") < F.lit(end)))
        add_mail(batch, state)


def update_statistics(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Counts of the seven statistics jobs after all import runs of the folder's stored mail table.

    A call that names the ``state`` folder of an earlier one goes on from its counts. Without a
    name, counting starts in a fresh folder below the checkpoint folder.
    """
    state = state or scratch_path(spark, "statistics")
    mail_rows = spark.read.schema(schema.MAIL_ROWS).parquet(tables.table_path(base, "mail_rows"))
    add_import_runs(mail_rows, state)
    return current_counts(spark, state)
