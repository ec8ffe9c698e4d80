"""Approximate statistics over the parsed messages of an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard.operators import sketches
from mailyard.plans.archive import messages


def approx_distinct_senders_by_month(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_senders_by_month(messages(spark, base))


def approx_distinct_correspondents(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_distinct_correspondents(messages(spark, base))


def approx_top_recipients(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return sketches.approx_top_recipients(messages(spark, base), k)


def approx_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_size_quantiles(messages(spark, base))
