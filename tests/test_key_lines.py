"""The key/count lines of every statistics job, written out by hand for the small archive.

The archive is that of test_archive.py; its names, addresses and messages are made up.
"""

from __future__ import annotations

import os

import pytest

from mailyard.operators import keyed
from mailyard.plans.imports import import_listing, refresh_from_listing
from mailyard.plans.jobs import JOBS, run_job
from mailyard.sources.maildir import read_maildir
from test_archive import FILES, write_tree
from test_sinks import read_lines

EXPECTED = {
    "msgBySize": ["0\t4", "20\t1", "40\t1"],
    "msgThreadLength": [
        "Budget\t4", "Budget:Ann Lee <ann@example.com>\t1", "Budget:ann@example.com\t1",
        "Budget:bob@example.com\t1", "FW: Budget\t1", "FW: Budget:cy@example.com\t1",
        "RE: Budget\t1", "RE: Budget:ann@example.com\t1"],
    "msgByTimePeriod": [
        "DATE:1-1-2001\t1", "DATE:1-10-2000\t1", "DATE:14-5-2001\t1", "DATE:15-5-2001\t1", "DATE:3-2-2001\t2",
        "DAY_OF_WEEK:1\t1", "DAY_OF_WEEK:2\t2", "DAY_OF_WEEK:3\t1", "DAY_OF_WEEK:7\t2",
        "HOUR:0\t1", "HOUR:12\t2", "HOUR:23\t1", "HOUR:7\t1", "HOUR:9\t1",
        "MONTH:1-2001\t1", "MONTH:10-2000\t1", "MONTH:2-2001\t2", "MONTH:5-2001\t2",
        "YEAR:2000\t1", "YEAR:2001\t5"],
    "msgSentByPerson": [
        "Ann Lee <ann@example.com>\t1", "ann@example.com\t2", "bob@example.com\t1", "cy@example.com\t2"],
    "msgReceived": ["Bob@example.com\t1", "ann@example.com\t3", "bob@example.com\t3", "cy@example.com\t1"],
    "msgSentByPersonGroupedByYear": [
        "MONTH:2000-10:ann@example.com\t1", "MONTH:2001-1:Ann Lee <ann@example.com>\t1",
        "MONTH:2001-2:cy@example.com\t1", "MONTH:2001-5:ann@example.com\t1", "MONTH:2001-5:bob@example.com\t1",
        "YEAR:2000:ann@example.com\t1", "YEAR:2001:Ann Lee <ann@example.com>\t1",
        "YEAR:2001:ann@example.com\t1", "YEAR:2001:bob@example.com\t1", "YEAR:2001:cy@example.com\t1"],
    "msgReceivedByPersonGroupedByYear": [
        "MONTH:2000-10:Bob@example.com\t1", "MONTH:2001-1:bob@example.com\t2", "MONTH:2001-2:ann@example.com\t1",
        "MONTH:2001-5:ann@example.com\t1", "MONTH:2001-5:bob@example.com\t1", "MONTH:2001-5:cy@example.com\t1",
        "YEAR:2000:Bob@example.com\t1", "YEAR:2001:ann@example.com\t2", "YEAR:2001:bob@example.com\t3",
        "YEAR:2001:cy@example.com\t1"],
}
CHART_ROWS = {"msg-sent": 4, "msg-received": 4, "msg-thread-length": 3, "msg-by-size": 2, "msg-by-day-week": 4,
              "msg-by-hour-day": 5, "msg-by-month-2001": 3, "msg-by-year": 2}


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    return read_maildir(spark, write_tree(str(tmp_path_factory.mktemp("tree")), FILES)).cache()


@pytest.fixture(scope="module")
def mail_table(listing, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("table") / "mail_table")
    import_listing(listing, target)
    return target


@pytest.mark.parametrize("job", list(JOBS))
def test_lines_of_each_job(spark, mail_table, tmp_path, job):
    run_job(spark, job, mail_table, str(tmp_path / "lines"))
    assert read_lines(str(tmp_path / "lines")) == EXPECTED[job]


def test_a_subject_that_reads_like_a_thread_and_sender_joins_that_key(spark):
    messages = spark.createDataFrame(
        [("Budget", "ann@example.com"), ("Budget:ann@example.com", None)], "subject string, sender string")
    assert sorted(map(tuple, keyed.thread_keys(messages).collect())) == [
        ("Budget", 1), ("Budget:ann@example.com", 2)]


def test_a_refresh_writes_every_table_job_and_chart(spark, listing, tmp_path):
    written = {r["output"]: r["rows"] for r in refresh_from_listing(spark, listing, str(tmp_path)).collect()}
    assert written == {
        "mail_table": 7, "messages": 7, **{f"jobs/{job}": len(lines) for job, lines in EXPECTED.items()},
        **{f"charts/{chart}.csv": rows for chart, rows in CHART_ROWS.items()}}
    for job, lines in EXPECTED.items():
        assert read_lines(os.path.join(tmp_path, "jobs", job)) == lines
