"""Valid but unusual headers. All names, addresses and subjects are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mailyard.operators import transforms
from mailyard.streaming import streams


def parsed(spark, header: str):
    raw = bytearray(header.encode() + b"\n\nbody\n")
    rows = spark.createDataFrame([("1", "p", "f", None, raw, None)],
                                 "id string, person string, folder string, path string, raw binary, imported_at timestamp")
    return transforms.parse_messages(rows).withColumn("epoch", F.unix_timestamp("sent_at")).first()


@pytest.mark.parametrize("header, column, expected", [
    ('From: "x <y> z" <b@x.test>', "sender", '"x <y> z" <b@x.test>'),
    ("From: a@x.test (Ann (work))", "sender", '"Ann (work)" <a@x.test>'),
    ("To: b@x.test (Bob (home)), c@x.test", "recipients", ["b@x.test", "c@x.test"]),
    ("Subject: =?utf-8?Q?caf=C3=A9?= =?no-such-set?Q?x?=", "subject", "=?utf-8?Q?caf=C3=A9?= =?no-such-set?Q?x?="),
    ("Subject: é =?utf-8?Q?caf=C3=A9_au?= lait", "subject", "é café au lait"),
    ("Subject: =?utf-8?B?w6k=?= =?utf-8?Q?=C3?= =?utf-8?Q?=A9=FF?=", "subject", "éé�"),
    ("Date: Mon, 1 Jan 2001 12:00:00 +1900", "epoch",
     int(datetime(2000, 12, 31, 17, tzinfo=timezone.utc).timestamp())),
])
def test_header(spark, header, column, expected):
    assert parsed(spark, header)[column] == expected


def test_thread_keeps_line_separators(spark):
    row = spark.createDataFrame([("Budget  ",), ("Budget \u0085",)], "subject string")
    assert [r.thread for r in transforms.with_thread(row).select("thread").collect()] == ["Budget  ", "Budget \u0085"]


def test_a_broken_result_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "counts").mkdir()
    (tmp_path / "counts" / "part-0.parquet").write_bytes(b"broken on purpose for this test")
    assert not streams.table_exists(spark, str(tmp_path / "missing"))
    assert streams.table_exists(spark, str(tmp_path / "counts"))
