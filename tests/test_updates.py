"""Statistics updated import by import equal one full count, repeats and stops included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from datafolders import data_path
from mailyard import schema
from mailyard.operators import transforms
from mailyard.plans import updates
from oracle import spark_rows


def full_count(mail_rows):
    parsed = transforms.parse_messages(mail_rows.where("raw is not null"))
    counts = None
    for job, statistic in updates.STATISTICS.items():
        rows = statistic(parsed).select(F.lit(job).alias("job"), "key", "n")
        counts = rows if counts is None else counts.unionByName(rows)
    return spark_rows(counts)


@pytest.fixture(scope="module")
def mail_rows(spark):
    return spark.read.schema(schema.MAIL_ROWS).parquet(data_path("odd/mail_rows.parquet")).dropDuplicates(["id"]).persist()


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_updates_by_day_equal_a_full_count(spark, folder):
    rows = spark.read.schema(schema.MAIL_ROWS).parquet(data_path(f"{folder}/mail_rows.parquet"))
    assert spark_rows(updates.update_statistics(spark, data_path(folder))) == full_count(rows)


def test_repeated_stopped_and_overlapping_updates(spark, mail_rows, scratch, monkeypatch):
    part = F.crc32("id") % 4
    first = mail_rows.where(part == 0)
    assert updates.add_mail(first, scratch) == first.count()
    before = spark_rows(updates.current_counts(spark, scratch))
    assert updates.add_mail(first, scratch) == 0
    assert spark_rows(updates.current_counts(spark, scratch)) == before == full_count(first)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(updates, "_commit", stop)
        updates.add_mail(mail_rows.where(part == 1), scratch)
    assert spark_rows(updates.current_counts(spark, scratch)) == before
    mixed = mail_rows.where(part <= 1)
    assert updates.add_mail(mixed, scratch) == mixed.count() - first.count()
    updates.compact_updates(spark, scratch)
    assert spark_rows(updates.current_counts(spark, scratch)) == full_count(mixed)
    updates.add_mail(mail_rows, scratch)
    assert spark_rows(updates.current_counts(spark, scratch)) == full_count(mail_rows)


def test_a_second_run_over_the_same_state_parses_nothing(spark, scratch, monkeypatch):
    counted = spark_rows(updates.update_statistics(spark, data_path("sf0.001"), scratch))

    def parse(_):
        raise AssertionError("parsed counted mail again")

    monkeypatch.setattr(transforms, "parse_messages", parse)
    assert spark_rows(updates.update_statistics(spark, data_path("sf0.001"), scratch)) == counted
