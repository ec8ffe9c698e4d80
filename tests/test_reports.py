"""Rankings and histograms over a few made-up messages, with ties, against hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from mailyard import schema
from mailyard.operators import reports

LONG_NAME = "A very long display name <a@x.test>"


@pytest.fixture(scope="module")
def messages(spark):
    def row(key, message_id, sender, recipients, subject, day, size):
        sent = day and dt.datetime(2001, 5, day, 9, tzinfo=dt.timezone.utc)
        return (key, "p", "f", message_id, sender, recipients, subject, sent, size)

    return spark.createDataFrame([
        row("1", "m2", "b@x.test", ["c@x.test", "c@x.test"], "Plan", 14, 50_000),
        row("2", "m1", "b@x.test", ["d@x.test"], "Re: Plan", 14, 50_000),
        row("3", None, "a@x.test", ["d@x.test"], "Lunch", 13, 50_000),
        row("4", None, "a@x.test", [], "Lunch", None, 20_480),
        row("5", "m3", LONG_NAME, None, None, 15, 10),
        row("6", "m4", None, ["e@x.test"], "Plan", 15, 90_000),
    ], schema.MESSAGES).cache()


def rows(df):
    return [tuple(r) for r in df.orderBy("position").collect()]


def test_rankings_break_ties_by_name(messages):
    assert rows(reports.top_senders(messages)) == [
        (1, "a@x.test", 2), (2, "b@x.test", 2), (3, LONG_NAME, 1)]
    assert rows(reports.top_senders(messages, 1)) == [(1, "a@x.test", 2)]
    assert rows(reports.top_recipients(messages)) == [(1, "c@x.test", 2), (2, "d@x.test", 2), (3, "e@x.test", 1)]
    assert rows(reports.top_threads(messages)) == [(1, "Plan", 3), (2, "Lunch", 2)]


def test_histograms_are_in_numeric_order(messages):
    assert rows(reports.size_report(messages)) == [(1, "20", 1), (2, "40", 3)]
    assert rows(reports.weekday_report(messages)) == [(1, "Sunday", 1), (2, "Monday", 2), (3, "Tuesday", 2)]
    assert rows(reports.hour_report(messages)) == [(1, "9", 5)]


def test_largest_messages_break_ties_by_message_id_then_row(messages):
    assert [r[4] for r in rows(reports.largest_messages(messages, 5))] == ["6", "2", "1", "3", "4"]


def test_display_columns(messages):
    short = {r["name"]: r["short_name"] for r in reports.with_short_name(reports.top_senders(messages)).collect()}
    assert short == {"a@x.test": "a@x.test", "b@x.test": "b@x.test", LONG_NAME: "..." + LONG_NAME[-29:]}
    sizes = reports.with_scaled(reports.size_report(messages), 10)
    assert [r["scaled"] for r in sizes.orderBy("position").collect()] == [0.1, 0.3]
    assert reports.with_scaled(reports.hour_report(messages)).first()["scaled"] == 0.005
