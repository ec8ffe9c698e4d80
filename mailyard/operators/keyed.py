"""The seven statistics jobs as ``(key, n)`` results with their text key formats.

These are the outputs written as ``key<TAB>count`` lines. Numbers in keys are not
zero-padded. Time keys are month-first ('MONTH:5-2001', 'DATE:14-5-2001'); the
per-person period keys are year-first ('MONTH:2001-5:<address>').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.subjects import thread_of
from mailyard.operators import statistics as stats


def _s(column: str) -> Column:
    return F.col(column).cast("string")


def size_keys(messages: DataFrame, width_kb: int = 20) -> DataFrame:
    """Size job: messages with a sender per bucket; key is the bucket's lower edge in KiB."""
    return stats.count_by_size(messages, width_kb).select(_s("size_kb").alias("key"), "n")


def thread_keys(messages: DataFrame) -> DataFrame:
    """Thread job: '<thread>' counts all of a thread's mail, '<thread>:<sender>' a sender's.

    Each message with a non-empty thread emits its thread key and, when it has a sender,
    its thread-and-sender key; one aggregation counts them. A subject holding ':' can
    produce a key equal to another thread-and-sender key, and equal keys form one row,
    as the text output would merge them.
    """
    thread = thread_of(F.col("subject"))
    rows = messages.select(thread.alias("thread"), "sender").where(F.col("thread") != "")
    keys = F.when(F.col("sender").isNull(), F.array(F.col("thread"))).otherwise(
        F.array(F.col("thread"), F.concat(F.col("thread"), F.lit(":"), F.col("sender"))))
    return (rows.select(F.explode(keys).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("n")))


def time_keys(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Time job: 'YEAR:2001', 'MONTH:5-2001', 'DATE:14-5-2001', 'DAY_OF_WEEK:1', 'HOUR:23'."""
    periods = stats.count_by_period(messages, tz)
    key = (F.when(F.col("grain") == "YEAR", F.concat(F.lit("YEAR:"), _s("year")))
           .when(F.col("grain") == "MONTH",
                 F.concat(F.lit("MONTH:"), _s("month"), F.lit("-"), _s("year")))
           .when(F.col("grain") == "DAY",
                 F.concat(F.lit("DATE:"), _s("day"), F.lit("-"), _s("month"), F.lit("-"), _s("year")))
           .when(F.col("grain") == "DAY_OF_WEEK", F.concat(F.lit("DAY_OF_WEEK:"), _s("day_of_week")))
           .otherwise(F.concat(F.lit("HOUR:"), _s("hour"))))
    return periods.select(key.alias("key"), "n")


def sent_keys(messages: DataFrame) -> DataFrame:
    """Sent job: one key per sender text."""
    return stats.count_sent(messages).select(F.col("sender").alias("key"), "n")


def received_keys(messages: DataFrame) -> DataFrame:
    """Received job: one key per recipient text; the total is the number of To entries."""
    return stats.count_received(messages).select(F.col("recipient").alias("key"), "n")


def _period_key(who: str) -> Column:
    return (F.when(F.col("grain") == "YEAR",
                   F.concat(F.lit("YEAR:"), _s("year"), F.lit(":"), F.col(who)))
            .otherwise(F.concat(F.lit("MONTH:"), _s("year"), F.lit("-"), _s("month"),
                                F.lit(":"), F.col(who))))


def sent_period_keys(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per-sender period job: 'YEAR:2001:<sender>' and 'MONTH:2001-5:<sender>'."""
    return stats.count_sent_by_period(messages, tz).select(_period_key("sender").alias("key"), "n")


def received_period_keys(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per-recipient period job: 'YEAR:2001:<recipient>' and 'MONTH:2001-5:<recipient>'."""
    return (stats.count_received_by_period(messages, tz)
            .select(_period_key("recipient").alias("key"), "n"))
