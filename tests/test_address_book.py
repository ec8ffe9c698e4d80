"""Names and spellings in the address book. All people are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from mailyard.operators.correspondents import address_book
from oracle import spark_rows

DAY = datetime(2001, 5, 14, tzinfo=timezone.utc)
MICROS = int(DAY.timestamp()) * 1_000_000


def test_names_spellings_and_ties(spark):
    rows = [("Pat Lee <P@x.test>", ["p@X.test", None, " q@x.test\t"], DAY), ('"Lee, Pat" <p@x.test>', None, None),
            ("Zoe <q@x.test>", [], None), ("Abe <q@x.test>", [], None), ('"Abe" <q@x.test>', [], None), ('"Zoe" <q@x.test>', [], None),
            ('"Lee, Pat" <p@x.test>', ["Quoted Name <q@x.test>", " ", "<>"], None), ("<r@x.test>", [], None), ("r@x.test", [], None), (None, [], DAY)]
    book = spark_rows(address_book(spark.createDataFrame(rows, "sender string, recipients array<string>, sent_at timestamp")))
    assert dict(book) == {("p@x.test", "Lee, Pat", 3, MICROS, MICROS): 1, ("q@x.test", "Abe", 6, MICROS, MICROS): 1,
                          ("r@x.test", None, 2, None, None): 1}
