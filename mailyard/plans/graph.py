"""Graph jobs over the parsed messages of an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard.operators import correspondents, graph
from mailyard.plans.archive import messages


def address_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of every address in the who-mails-whom graph."""
    return graph.pagerank(messages(spark, base).select("sender", "recipients"))


def correspondent_groups(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of addresses that exchanged any mail."""
    return graph.connected_groups(messages(spark, base).select("sender", "recipients"))


def correspondent_cores(spark: SparkSession, base: str) -> DataFrame:
    """How deep each address sits in the network of people who write to each other."""
    return correspondents.correspondent_cores(messages(spark, base).select("sender", "recipients"))


def same_owner_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of addresses that may belong to one person."""
    return correspondents.same_owner_addresses(messages(spark, base).select("sender", "recipients", "sent_at"))


def news_spread(spark: SparkSession, base: str) -> DataFrame:
    """Who could have learned what the busiest sender knew, by mail passed on in order of time."""
    return correspondents.news_spread(messages(spark, base).select("sender", "recipients", "sent_at"))
