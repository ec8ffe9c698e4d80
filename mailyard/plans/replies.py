"""Jobs over an archive's parsed messages with reply headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard.operators import replies
from mailyard.sources import tables


def reply_trees(spark: SparkSession, base: str) -> DataFrame:
    """Parent, first message and depth of every message, from its reply headers."""
    return replies.reply_trees(tables.load(spark, base, "threaded_messages"))


def reply_latency(spark: SparkSession, base: str) -> DataFrame:
    """Time to the first reply for each sender's messages."""
    return replies.reply_latency(tables.load(spark, base, "threaded_messages"))


def missing_messages(spark: SparkSession, base: str) -> DataFrame:
    """Lost or deleted mail that other messages still name."""
    return replies.missing_messages(tables.load(spark, base, "threaded_messages"))
