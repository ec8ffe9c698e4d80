"""Approximate statistics with bounded memory per group, all mergeable sketches run by Spark.

* distinct counts use DataSketches HLL (``hll_sketch_agg``), which stays exact-sized
  for small groups and grows to 2^lg_k registers for large ones;
* heavy hitters use the frequent-items sketch behind ``approx_top_k``;
* quantiles use ``percentile_approx`` (Greenwald-Khanna summaries).

Every sketch is built per task (partial aggregation) and merged after the shuffle, so a
sender or month holding a large share of the rows costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.functions.calendar import calendar_parts
from mailyard.operators.transforms import explode_recipients

# 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14
# Items tracked by the frequent-items sketch; its count error is about 3.5 / 16384 of all rows.
TOP_K_TRACKED = 10000
QUANTILES = [0.5, 0.9, 0.99, 0.999]
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10000


def _distinct_estimate(column: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K)).cast("double")


def approx_distinct_senders_by_month(messages: DataFrame) -> DataFrame:
    """Estimated distinct sender texts per (year, month) in UTC."""
    cal = calendar_parts(F.col("sent_at"), "UTC")
    rows = (messages.where(F.col("sender").isNotNull() & F.col("sent_at").isNotNull())
            .select("sender", cal["year"].alias("year"), cal["month"].alias("month")))
    return rows.groupBy("year", "month").agg(_distinct_estimate("sender").alias("senders_estimate"))


def approx_distinct_correspondents(messages: DataFrame) -> DataFrame:
    """Estimated distinct recipient texts per sender, for senders with at least one To entry."""
    rows = explode_recipients(messages.where(F.col("sender").isNotNull()))
    return rows.groupBy("sender").agg(_distinct_estimate("recipient").alias("recipients_estimate"))


def approx_top_recipients(messages: DataFrame, k: int = 50) -> DataFrame:
    """Estimated k heaviest recipients in one bounded-memory pass: (position, name, value_estimate).

    The sketch returns more candidates than needed (4k) so that ties at rank k are
    broken by name, not by the sketch's internal order.
    """
    recipients = explode_recipients(messages).select("recipient")
    top = recipients.agg(F.expr(
        f"approx_top_k(recipient, {4 * k}, {TOP_K_TRACKED})").alias("_items"))
    items = top.select(F.explode("_items").alias("_item")).select(
        F.col("_item.item").alias("name"), F.col("_item.count").cast("long").alias("value_estimate"))
    order = [F.col("value_estimate").desc(), F.col("name").asc()]
    ranked = items.orderBy(*order).limit(k)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         "name", "value_estimate")


def approx_size_quantiles(messages: DataFrame) -> DataFrame:
    """(q, size_bytes) for the median and high percentiles, rank error at most 1/10,000 of rows."""
    quantiles = F.percentile_approx("size_bytes", QUANTILES, QUANTILE_ACCURACY)
    values = messages.agg(quantiles.alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_values").alias("v"))
    return values.select(F.explode(pairs).alias("_pair")).select(
        F.col("_pair.q").cast("double").alias("q"), F.col("_pair.v").cast("long").alias("size_bytes"))
