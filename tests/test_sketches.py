"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mailyard.functions.calendar import calendar_parts
from mailyard.operators import sketches, statistics
from mailyard.plans.archive import messages
from datafolders import data_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(spark, request):
    return messages(spark, data_path(request.param)).cache()


def test_distinct_senders_by_month(parsed):
    cal = calendar_parts(F.col("sent_at"), "UTC")
    exact = {(r["year"], r["month"]): r["n"] for r in parsed
             .where(F.col("sender").isNotNull() & F.col("sent_at").isNotNull())
             .groupBy(cal["year"].alias("year"), cal["month"].alias("month"))
             .agg(F.countDistinct("sender").alias("n")).collect()}
    estimates = {(r["year"], r["month"]): r["senders_estimate"]
                 for r in sketches.approx_distinct_senders_by_month(parsed).collect()}
    assert estimates.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.05 * n, key


def test_distinct_correspondents(parsed):
    pairs = statistics.count_pairs(parsed)
    exact = {r["sender"]: r["n"] for r in pairs.groupBy("sender").agg(F.count("*").alias("n")).collect()}
    estimates = {r["sender"]: r["recipients_estimate"]
                 for r in sketches.approx_distinct_correspondents(parsed).collect()}
    assert estimates.keys() == exact.keys()
    for sender, n in exact.items():
        assert abs(estimates[sender] - n) <= 0.05 * n, sender


def test_top_recipients_bounds(parsed):
    exact = {r["recipient"]: r["n"] for r in statistics.count_received(parsed).collect()}
    total = sum(exact.values())
    c50 = sorted(exact.values(), reverse=True)[min(49, len(exact) - 1)]
    got = sketches.approx_top_recipients(parsed).orderBy("position").collect()
    assert len(got) <= 50
    names = {r["name"] for r in got}
    for name, count in exact.items():
        if count > c50 + 0.002 * total:
            assert name in names
    for r in got:
        assert exact[r["name"]] >= c50 - 0.002 * total
        assert abs(r["value_estimate"] - exact[r["name"]]) <= 0.001 * total
    order = [(-r["value_estimate"], r["name"]) for r in got]
    assert order == sorted(order) and [r["position"] for r in got] == list(range(1, len(got) + 1))


def test_size_quantiles(parsed):
    sizes = sorted(r[0] for r in parsed.select("size_bytes").collect())
    n = len(sizes)
    for row in sketches.approx_size_quantiles(parsed).collect():
        target = math.ceil(row["q"] * n)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == row["size_bytes"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1
