"""Physical plans have the shape the statistics are designed for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailyard import schema
from mailyard.functions.calendar import MONTH_LABELS
from mailyard.operators import reports, statistics
from mailyard.operators.transforms import parse_messages
from mailyard.plans import archive, imports, jobs
from mailyard.sources import tables
from datafolders import data_path

BASE = data_path("sf0.001")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_single_pass_period_counts_scan_once(spark):
    plan = physical(archive.count_by_period(spark, BASE))
    assert plan.count("FileScan parquet") == 1 and plan.count("Expand") == 1


def test_thread_activity_scans_once(spark):
    plan = physical(archive.thread_activity(spark, BASE))
    assert plan.count("FileScan parquet") == 1


def test_top_k_is_not_a_global_sort(spark):
    plan = physical(reports.top_senders(archive.messages(spark, BASE)))
    assert "TakeOrderedAndProject" in plan


def test_stored_statistics_push_filters_and_prune_columns(spark):
    plan = physical(archive.count_sent(spark, BASE))
    assert "PushedFilters: [IsNotNull(sender)]" in plan
    assert "ReadSchema: struct<sender:string>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_on_parsed_columns_do_not_repeat_the_parse(spark):
    parsed = parse_messages(jobs.read_mail_table(spark, BASE))
    plan = optimized(parsed.where(F.col("sender").isNotNull()).groupBy("sender").count())
    filters = [line for line in plan.splitlines() if "Filter" in line and "isnotnull(sender" in line]
    assert filters and all("regexp" not in line.lower() and "rlike" not in line.lower()
                           for line in filters)


def test_subject_decoding_runs_only_when_subjects_are_needed(spark):
    parsed = parse_messages(jobs.read_mail_table(spark, BASE))
    assert "ArrowEvalPython" not in physical(parsed.groupBy("sender").count())
    assert "ArrowEvalPython" in physical(parsed.groupBy("subject").count())


def test_mbox_segments_are_spread_once_before_splitting(spark):
    plan = physical(imports.mbox_sent_counts(spark, BASE))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    # One spread of the file segments, one shuffle for the count; nothing added by the parse.
    assert len(exchanges) == 2
    assert any("hashpartitioning(path" in line and "_segment" in line for line in exchanges)
    assert "RoundRobinPartitioning" not in plan


def test_stored_mail_is_shuffled_only_on_request(spark, scratch):
    rows = spark.createDataFrame([(f"m{i}", "ann", "inbox", None, b"x", None) for i in range(64)],
                                 schema.MAIL_ROWS)
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    assert "Exchange" not in physical(tables.read_mail_table(spark, f"{scratch}/one"))
    assert "RoundRobinPartitioning" in physical(tables.read_mail_table(spark, f"{scratch}/one", spread=True))


def test_year_reports_skip_rows_outside_their_years(spark):
    plan = physical(reports.month_report(archive.messages(spark, BASE), 2001))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(sent_at" in scan and "LessThan(sent_at" in scan


@pytest.mark.parametrize("tz", ["UTC", "Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_year_reports_equal_the_unrestricted_counts(spark, tz):
    messages = archive.messages(spark, data_path("odd"))
    months = {MONTH_LABELS[r["month"] - 1]: r["n"]
              for r in statistics.count_by_month(messages, tz).collect() if r["year"] == 2001}
    got = {r["label"]: r["value"] for r in reports.month_report(messages, 2001, tz).collect()}
    assert got == months
    years = {r["year"]: r["n"] for r in statistics.count_by_year(messages, tz).collect()
             if 1997 <= r["year"] <= 2002}
    got_years = {int(r["label"]): r["value"] for r in reports.year_report(messages, 1997, 2002, tz).collect()}
    assert got_years == years
