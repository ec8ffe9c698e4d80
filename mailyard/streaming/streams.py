"""Structured Streaming versions of the import and the statistics.

Every stream reads Parquet files as they appear, keeps its state in a checkpoint and
writes through ``foreachBatch`` into a Parquet result table in an idempotent way, so a
stop at any point followed by a restart neither loses nor double counts rows:

* running counts use update mode; each micro-batch appends just its changed groups,
  with their new totals, as its own partition of the result table (replaced whole when
  the batch is replayed), so a batch costs in proportion to its changes, never to the
  table; counts only grow, so a group's current value is its largest row
  (:func:`read_counts`), and :func:`compact_counts` writes a compacted copy;
* deduplication appends each batch into its own partition, replaced on replay;
* the import appends each batch's mail rows the same way; a path's current version
  is resolved when the table is read (:func:`mail_table_view`), and
  :func:`compact_mail_versions` writes a copy holding only current versions.

No watermark is set: the statistics must count late mail however late it is, so their
state is kept for the life of the stream (the RocksDB state store keeps it on disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailyard import schema
from mailyard.functions.calendar import calendar_parts
from mailyard.functions.subjects import thread_of
from mailyard.operators import transforms
from mailyard.operators.reports import rank_counts
from mailyard.session import RECOMMENDED_CONF, table_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(spark: SparkSession, source: str, table_schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(table_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _append_batch(batch: DataFrame, target: str, epoch: int) -> None:
    """Write a micro-batch's rows as partition ``_batch=<epoch>`` of ``target``, replacing
    that partition if the batch is replayed after a restart."""
    (batch.withColumn("_batch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(target))


def _start(rows: DataFrame, mode: str, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that appends each micro-batch to ``target``.

    Its state is kept in RocksDB whatever the session uses otherwise: a query takes the
    settings of the moment it starts, so the session's own setting is put back at once.
    """
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: _append_batch(batch, target, epoch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything it found, re-raising failures."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def maintain_counts(counts: DataFrame, keys: list[str], target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep a streaming count's current values readable from the Parquet table ``target``.

    Each micro-batch appends the groups it changed with their new running totals; read
    the current counts with :func:`read_counts`.
    """
    return _start(counts, "update", target, checkpoint, available_now)


def read_counts(spark: SparkSession, target: str, keys: list[str], empty_schema=None) -> DataFrame:
    """The current counts kept by :func:`maintain_counts`: the largest ``n`` per group.

    Groups holding NULL keys are groups like any other. One aggregation, pre-summed per
    task. ``empty_schema`` (the counts' schema) gives an empty result when no batch has
    written anything yet.
    """
    if not table_exists(spark, target):
        if empty_schema is None:
            raise FileNotFoundError(target)
        return spark.createDataFrame([], empty_schema).select(*keys, "n")
    return spark.read.parquet(target).groupBy(*keys).agg(F.max("n").alias("n"))


def compact_counts(spark: SparkSession, source: str, keys: list[str], target: str) -> None:
    """Write the current counts of ``source`` to the new table ``target`` as one batch.

    A long-running stream appends a row per changed group per batch; a compacted copy
    holds one row per group and can take the place of ``source`` for readers and for a
    stream restarted on it. ``target`` must not exist yet.
    """
    (read_counts(spark, source, keys).withColumn("_batch", F.lit(-1)).write
     .mode("errorifexists").partitionBy("_batch").parquet(target))


def read_result(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target).select(*columns)


# Streaming statistics over parsed messages: each returns (aggregated stream, key columns).

def count_by_date_stream(messages: DataFrame, tz: str = "UTC") -> tuple[DataFrame, list[str]]:
    day = calendar_parts(F.col("sent_at"), tz)["date"]
    counts = (messages.where(F.col("sent_at").isNotNull()).select(day.alias("date"))
              .groupBy("date").agg(F.count(F.lit(1)).alias("n")))
    return counts, ["date"]


def hourly_volume_stream(messages: DataFrame) -> tuple[DataFrame, list[str]]:
    counts = (messages.where(F.col("sent_at").isNotNull())
              .groupBy(F.window("sent_at", "1 hour")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"), "n"))
    return counts, ["window_start"]


def sender_counts_stream(messages: DataFrame) -> tuple[DataFrame, list[str]]:
    counts = (messages.where(F.col("sender").isNotNull())
              .groupBy("sender").agg(F.count(F.lit(1)).alias("n")))
    return counts, ["sender"]


def thread_activity_stream(messages: DataFrame) -> tuple[DataFrame, list[str]]:
    """Both thread grains from one aggregation: each row is expanded into its two groups."""
    threads = (messages.select("sender", thread_of(F.col("subject")).alias("thread"))
               .where(F.col("thread") != ""))
    grains = F.array(
        F.struct(F.lit("THREAD").alias("grain"), F.lit(None).cast("string").alias("sender")),
        F.struct(F.lit("THREAD_SENDER").alias("grain"), F.col("sender").alias("sender")))
    expanded = (threads.select("thread", F.explode(grains).alias("_g"))
                .select(F.col("_g.grain").alias("grain"), "thread", F.col("_g.sender").alias("sender"))
                .where((F.col("grain") == "THREAD") | F.col("sender").isNotNull()))
    counts = expanded.groupBy("grain", "thread", "sender").agg(F.count(F.lit(1)).alias("n"))
    return counts, ["grain", "thread", "sender"]


def received_by_period_stream(messages: DataFrame, tz: str = "UTC") -> tuple[DataFrame, list[str]]:
    cal = calendar_parts(F.col("sent_at"), tz)
    entries = messages.where(F.col("sent_at").isNotNull()).select(
        F.explode("recipients").alias("recipient"), cal["year"].alias("year"),
        cal["month"].alias("month"))
    grains = F.array(
        F.struct(F.lit("YEAR").alias("grain"), F.lit(None).cast("int").alias("month")),
        F.struct(F.lit("MONTH").alias("grain"), F.col("month").alias("month")))
    expanded = entries.select("recipient", "year", F.explode(grains).alias("_g")).select(
        F.col("_g.grain").alias("grain"), "recipient", "year", F.col("_g.month").alias("month"))
    counts = expanded.groupBy("grain", "recipient", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    return counts, ["grain", "recipient", "year", "month"]


def top_from_counts(counts: DataFrame, k: int = 50) -> DataFrame:
    """The live ranking read off a maintained sender-count table."""
    return rank_counts(counts, "sender", k)


def drop_repeats(messages: DataFrame, target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Forward each distinct full row once into ``target``; repeats arriving later are dropped.

    Every column takes part in the comparison, so rows sharing only an id or Message-ID
    are kept. The state holds a SHA-256 of each row, not the row itself. Each micro-batch
    is written to its own partition, replaced if the batch is replayed after a restart.
    """
    # JSON would cut timestamps to milliseconds.
    values = F.struct(*[F.unix_micros(c).alias(c) if c == "sent_at" else F.col(c) for c in schema.MESSAGE_COLUMNS])
    digest = F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256)
    distinct = messages.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
    return _start(distinct, "append", target, checkpoint, available_now)


def import_files(files: DataFrame, target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep a mail table current as listed files arrive; rewrites replace older versions.

    Each micro-batch appends its mail rows (id, person, folder, path, raw, and the file's
    ``modified_at`` and ``length``) as its own partition, so a batch writes only what
    arrived. :func:`mail_table_view` reads every path's current version (greatest
    ``modified_at``, then length, then bytes) across all batches, so a late, older row
    never brings back a file that was since rewritten or emptied.
    """
    person, folder = transforms.path_labels(F.col("path"))
    mails = files.select(F.sha2("path", 256).alias("id"), "path", person.alias("person"), folder.alias("folder"),
                         "raw", "modified_at", "length")
    return _start(mails, "append", target, checkpoint, available_now)


def _current_versions(spark: SparkSession, target: str) -> DataFrame:
    return transforms.current_versions(spark.read.parquet(target).drop("_batch"))


def mail_table_view(spark: SparkSession, target: str) -> DataFrame:
    """The streamed mail table as (id, path, person, folder, raw), non-empty files only.

    Resolving current versions shuffles the stored versions by path once per read.
    """
    return (_current_versions(spark, target).where(F.octet_length("raw") > 0)
            .select("id", "path", "person", "folder", "raw"))


def compact_mail_versions(spark: SparkSession, source: str, target: str) -> None:
    """Write only the current version of every path of ``source`` to the new table ``target``.

    Empty current versions are kept, so the copy can take the place of ``source`` for a
    stream restarted on it. ``target`` must not exist yet.
    """
    (_current_versions(spark, source).withColumn("_batch", F.lit(-1)).write
     .mode("errorifexists").partitionBy("_batch").parquet(target))
