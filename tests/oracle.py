"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["mail_files", "mail_rows", "mbox_files", "parsed_messages", "threaded_messages", "orders"]


def _normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_normalize(v) for v in value)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    columns = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
               else F.col(f.name) for f in df.schema.fields]
    return Counter(tuple(_normalize(v) for v in row) for row in df.select(columns).collect())


def duckdb_rows(base: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(base, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = Counter(tuple(_normalize(v) for v in row) for row in result.fetchall())
    con.close()
    return names, rows


def assert_same(df: DataFrame, base: str, sql: str) -> None:
    names, expected = duckdb_rows(base, sql)
    assert df.columns == names
    actual = spark_rows(df)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
