"""Building small raw messages for tests. All names, addresses and texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def message(headers: list[str], body: bytes | str = b"", newline: str = "\n") -> bytes:
    head = newline.join(headers).encode("utf-8")
    content = body.encode("utf-8") if isinstance(body, str) else body
    return head + (newline * 2).encode() + content


def mails(spark: SparkSession, raws: list[bytes | None]) -> DataFrame:
    rows = [(f"m{i}", "ann", "inbox", raw) for i, raw in enumerate(raws)]
    return spark.createDataFrame(rows, "id string, person string, folder string, raw binary")
