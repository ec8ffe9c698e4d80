"""Sinks: key/count text files, report CSVs and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.reports import CHARTS, chart_exports
from mailyard.session import materialize


def write_counts(counts: DataFrame, path: str, numeric_keys: bool = False) -> None:
    """Write ``key<TAB>count`` lines sorted by key; fail if ``path`` already exists.

    Text keys sort bytewise (so month 10 precedes month 2 in tagged keys); numeric keys,
    such as size buckets, sort by value. The sort is a range-partitioned global sort, so
    part files concatenate in key order.
    """
    order = F.col("key").cast("long") if numeric_keys else F.col("key")
    lines = counts.orderBy(order).select(
        F.concat_ws("\t", F.col("key"), F.col("n").cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(path)


def write_report(report: DataFrame, path: str, first_column: str, mode: str = "overwrite") -> None:
    """Write a report as one CSV with a two-column header, rows in position order.

    Quotes are escaped by doubling and leading or trailing spaces are kept, so senders
    and subjects holding commas, quotes or tabs survive a round trip.
    """
    (report.coalesce(1).sortWithinPartitions("position")
     .select(first_column, "value")
     .write.mode(mode)
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_charts(messages: DataFrame, folder: str, mode: str = "overwrite") -> list[str]:
    """Write every chart series as ``<folder>/<chart>.csv``; returns the chart names.

    The series come from :func:`chart_exports` (one scan of the messages), stored once;
    each CSV is cut from that small table.
    """
    write_chart_table(materialize(chart_exports(messages)), folder, mode)
    return list(CHARTS)


def write_chart_table(charts: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write the rows of a :func:`chart_exports` table as one CSV per chart."""
    for chart, (_, first_column) in CHARTS.items():
        series = charts.where(F.col("chart") == chart).select(
            "position", F.col("label").alias(first_column), "value")
        write_report(series, f"{folder.rstrip('/')}/{chart}.csv", first_column, mode)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
