"""Row order inside groups of any size: places of rows, and digests over ordered values.

A group may hold a large share of all rows, so none is handled by a window over the
whole group: rows are sorted in ranges, and each range only needs to know how many rows
of its first group came before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailyard.session import stored


def placed(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """``rows``, stored once, with ``place``: each row's place in its group by ``order``, from 0.

    ``group`` names a column without nulls. Rows that are equal in ``order`` follow
    each other in any order.
    """

    def number(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, held = None, 0
        for batch in source:
            groups = batch.column(group).to_numpy(zero_copy_only=False)
            if not len(groups):
                continue
            starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
            sizes = np.diff(np.append(starts, len(groups)))
            places = np.arange(len(groups)) - np.repeat(starts, sizes)
            if groups[0] == last:
                places[:sizes[0]] += held
            last, held = groups[-1], int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places), pa.array(np.full(len(groups), part))],
                [*batch.schema.names, "place", "_part"])

    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    sorted_rows = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    numbered = stored(sorted_rows.mapInArrow(number, f"{shape}, place long, _part long"), "placed")
    # Only a group that runs on into further ranges has an offset there: one row a range at most.
    counts = numbered.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.sum("_n").over(earlier)).where("_before > 0").drop("_n")
    return numbered.join(F.broadcast(offsets), [group, "_part"], "left").select(
        *rows.columns, (F.col("place") + F.coalesce("_before", F.lit(0))).alias("place"))


def group_digests(rows: DataFrame, group: str, order: str, value: str, separator: str) -> DataFrame:
    """(group, sha256): lowercase hex SHA-256 of each group's values, by ``order``, joined by ``separator``.

    A digest reads its group from start to end in one task, which streams the sorted
    values and holds none of them. ``group`` names a column without nulls.
    """
    kind = rows.schema[group].dataType.simpleString()

    def digest(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        glue = separator.encode()
        for batch in source:
            groups, digests = [], []
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == current:
                    state.update(glue)
                else:
                    if state is not None:
                        groups.append(current)
                        digests.append(state.hexdigest())
                    current, state = key, hashlib.sha256()
                state.update(data)
            yield pa.RecordBatch.from_arrays([pa.array(groups, batch.column(0).type), pa.array(digests, pa.string())],
                                             [group, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], batch.column(0).type), pa.array([state.hexdigest()])], [group, "sha256"])

    return rows.repartition(group).sortWithinPartitions(group, order) \
        .select(group, F.col(value).cast("string").cast("binary").alias(value)) \
        .mapInArrow(digest, f"`{group}` {kind}, sha256 string")
