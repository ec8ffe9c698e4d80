"""A bit table of 64-bit hashes, small enough to broadcast whatever it stands for.

It answers "surely absent" or "maybe present". Tasks use it to keep back rows that a
later join would drop anyway; a full table only lets more rows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 8


def mark_table(hashes: DataFrame, column: str, bits: int = 26) -> Broadcast:
    """Broadcast a table of ``2**bits`` bits (8 MiB by default) of the longs in ``column``."""
    slot_size = 1 << (bits - SLOT_BITS)

    def fill(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[int, np.ndarray] = {}
        for batch in source:
            places = batch.column("_hash").to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            owners = (places >> np.uint64(bits - SLOT_BITS)).astype(np.int64)
            for slot in np.unique(owners):
                own = (places[owners == slot] & np.uint64(slot_size - 1)).astype(np.int64)
                marks = np.zeros(slot_size, bool)
                marks[own] = True
                slots[int(slot)] = slots.get(int(slot), np.uint8(0)) | np.packbits(marks)
        for slot, table in slots.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([slot]), pa.array([pa.compress(table.tobytes(), "zstd", asbytes=True)])], ["slot", "marks"])

    values = hashes.select(F.col(column).alias("_hash"))
    # Slots travel compressed: most tables are nearly empty, and the driver holds all slots at once.
    table = np.zeros((1 << SLOT_BITS, slot_size >> 3), np.uint8)
    for row in values.repartition(F.shiftrightunsigned("_hash", 64 - SLOT_BITS)) \
            .mapInArrow(fill, "slot long, marks binary").collect():
        table[row.slot] = np.frombuffer(pa.decompress(row.marks, slot_size >> 3, "zstd"), np.uint8)
    return hashes.sparkSession.sparkContext.broadcast((bits, table.tobytes()))


def marked(table: tuple[int, bytes], hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (unsigned 64-bit) may be in the table; all others are surely not."""
    bits, data = table
    places = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (np.frombuffer(data, np.uint8)[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


def may_be_marked(table: Broadcast, hashes: Column) -> Column:
    """:func:`marked` for a column of longs; only the hashes leave the JVM, no other column."""
    look_up = F.pandas_udf(lambda keys: pd.Series(marked(table.value, keys.to_numpy().view(np.uint64))), "boolean")
    return look_up(hashes)
