"""Splitting mbox archives into single messages.

A line that begins with the five bytes ``From `` at the start of the file or right
after a line break (LF or CRLF) is an envelope line. It starts a message and is not
part of it. A message runs from the byte after the envelope line's line break up to,
but not including, the line break before the next envelope line, or to the end of the
file. An empty message gives no row but keeps its position. Bytes before the first envelope line are not a message. ``>From `` lines are
left as they are and bytes are never re-encoded.

Two readers apply this rule, both splitting one large archive in many tasks:
:func:`split_mbox` takes files already loaded as one row each (so a file stays under
2 GiB) and cuts each into segments at envelope lines, and :func:`read_mbox` reads
files from a filesystem in byte ranges, with no size limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.operators.transforms import path_labels

# The line break before an envelope line; the envelope itself stays with its message.
ENVELOPE_BREAK = r"\r?\n(?=From )"


# Bytes per segment that :func:`split_mbox` hands to one task.
SEGMENT_BYTES = 8 * 1024 * 1024
_SEGMENTS = "path string, _segment int, _bytes binary, _offset long, _envelope_first boolean"


def _cut_files(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut each file's bytes at envelope lines about every ``segment_bytes`` bytes.

    A cut is the first envelope line in each window of ``segment_bytes`` (a window
    without one gives no cut), so no message is cut. Each segment carries the number of
    envelope lines before it in its file, and loses the line break before the next
    segment's envelope line, which belongs to no message. ``bytes.find`` and
    ``bytes.count`` read the file a constant number of times. Output batches are cut at
    about ``segment_bytes`` bytes.
    """
    columns, held = [[], [], [], [], []], 0

    def emit():
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
             pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.int64()),
             pa.array(columns[4], pa.bool_())],
            names=["path", "_segment", "_bytes", "_offset", "_envelope_first"])

    for batch in batches:
        raws = batch.column("raw")
        for row, path in enumerate(batch.column("path").to_pylist()):
            data = raws[row].as_py()
            if not data:
                continue
            cuts = [0]
            for k in range(1, -(-len(data) // segment_bytes)):
                found = data.find(_ENVELOPE, k * segment_bytes, (k + 1) * segment_bytes + len(_ENVELOPE) - 1)
                if found != -1 and found + 1 < len(data):
                    cuts.append(found + 1)
            bounds = cuts + [len(data)]
            before = 0
            for index in range(len(cuts)):
                start, end = bounds[index], bounds[index + 1]
                first = data.startswith(_ENVELOPE[1:], start)
                envelopes = data.count(_ENVELOPE, start, end) + (1 if first else 0)
                piece = data[start:end]
                if index + 1 < len(cuts):
                    piece = piece[:-2] if piece.endswith(b"\r\n") else piece[:-1]
                for column, value in zip(columns, (path, index, piece, before, first)):
                    column.append(value)
                before += envelopes
                held += len(piece)
                if held >= segment_bytes:
                    yield emit()
                    columns, held = [[], [], [], [], []], 0
    if columns[0]:
        yield emit()


def split_mbox(mbox_files: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """``(path, position, person, folder, raw)``: one row per message of each mbox file.

    ``position`` numbers messages from 1 within their file; identical messages stay
    separate rows. Labels come from the mbox path as for any mail file. The task that
    reads a file only cuts it at envelope lines about every ``segment_bytes`` bytes and
    counts each segment's envelope lines (:func:`_cut_files`); the segments are then
    spread over all tasks by (path, segment) and split into messages there (ISO-8859-1
    view, so characters are bytes), so a very large file is split by many tasks.
    """
    segments = (mbox_files.select("path", "raw")
                .mapInArrow(lambda batches: _cut_files(batches, segment_bytes), _SEGMENTS)
                .repartition("path", "_segment"))
    text = F.decode(F.col("_bytes"), "ISO-8859-1")
    pieces = segments.select(
        "path", "_offset", "_envelope_first",
        F.posexplode(F.split(text, ENVELOPE_BREAK, -1)).alias("_index", "_piece"))
    messages = pieces.where(F.col("_piece").startswith("From "))
    line_end = F.locate("\n", F.col("_piece"))
    content = F.when(line_end > 0, F.substr(F.col("_piece"), line_end + 1)).otherwise(F.lit(""))
    position = (F.col("_offset") + F.col("_index")
                + F.when(F.col("_envelope_first"), 1).otherwise(0))
    person, folder = path_labels(F.col("path"))
    return messages.select(
        "path", position.cast("int").alias("position"), person.alias("person"),
        folder.alias("folder"), F.encode(content, "ISO-8859-1").alias("raw")).where(F.octet_length("raw") > 0)


def mbox_mail_rows(messages: DataFrame) -> DataFrame:
    """Mail table rows for split mbox messages; ``id`` hashes the path and position."""
    key = F.concat(F.col("path"), F.lit("#"), F.col("position").cast("string"))
    return messages.select(F.sha2(key, 256).alias("id"), "person", "folder", "path", "raw")


# Bytes of an mbox file one task reads in :func:`read_mbox`.
MBOX_CHUNK_BYTES = 64 * 1024 * 1024
# Step by which a task reads on past its range to finish its last message.
_READ_AHEAD = 1024 * 1024
_ENVELOPE = b"\nFrom "


class _Range:
    """One byte range [start, end) of an mbox file of ``size`` bytes, read once."""

    def __init__(self, handle, size: int, start: int, end: int):
        self.handle, self.size = handle, size
        self.low = max(start - 1, 0)
        self.block = handle.read_at(min(end + len(_ENVELOPE), size) - self.low, self.low)
        starts = [0] if start == 0 and self.block.startswith(_ENVELOPE[1:]) else []
        found = self.block.find(_ENVELOPE)
        while found != -1 and self.low + found + 1 < end:
            starts.append(self.low + found + 1)
            found = self.block.find(_ENVELOPE, found + 1)
        # Envelope lines beginning in the range, and where the message after the last ends.
        self.starts = starts
        self.end = end

    def _read(self, begin: int, stop: int) -> bytes:
        high = self.low + len(self.block)
        if self.low <= begin and stop <= high:
            return self.block[begin - self.low:stop - self.low]
        return self.handle.read_at(stop - begin, begin)

    def _next_envelope(self) -> int:
        """Start of the first envelope line at or after the range's end; the file size if none."""
        position = self.end - 1
        while position < self.size:
            block = self.handle.read_at(min(_READ_AHEAD + len(_ENVELOPE), self.size - position), position)
            found = block.find(_ENVELOPE)
            if found != -1:
                return position + found + 1
            position += _READ_AHEAD
        return self.size

    def messages(self) -> Iterator[bytes]:
        """Each message: the bytes after its envelope line, up to the line break before
        the next envelope line (LF or CRLF), or to the end of the file."""
        for index, envelope in enumerate(self.starts):
            following = (self.starts[index + 1] if index + 1 < len(self.starts)
                         else self._next_envelope())
            whole = self._read(envelope, following)
            if following < self.size:
                whole = whole[:-2] if whole.endswith(b"\r\n") else whole[:-1]
            line_end = whole.find(b"\n")
            yield b"" if line_end == -1 else whole[line_end + 1:]


def _ranges_of(batch: pa.RecordBatch):
    from mailyard.sources.maildir import _filesystem
    columns = [batch.column(c).to_pylist() for c in ("path", "chunk", "start", "end", "length")]
    for path, chunk, start, end, size in zip(*columns):
        filesystem, location = _filesystem(path)
        with filesystem.open_input_file(location) as handle:
            yield path, chunk, _Range(handle, size, start, end)


def _count_envelopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(path, chunk, len(part.starts)) for path, chunk, part in _ranges_of(batch)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.int64())], names=["path", "chunk", "n"])


def _split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages of each range, one output batch per range, so a worker holds one range at a time."""
    for batch in batches:
        offsets = batch.column("offset").to_pylist()
        for (path, _chunk, part), offset in zip(_ranges_of(batch), offsets):
            raws = list(part.messages())
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(raws), pa.string()),
                 pa.array(range(offset + 1, offset + 1 + len(raws)), pa.int64()),
                 pa.array(raws, pa.binary())],
                names=["path", "position", "raw"])


def read_mbox(spark: SparkSession, root: str, chunk_bytes: int = MBOX_CHUNK_BYTES) -> DataFrame:
    """``(path, position, person, folder, raw)`` for every message of every mbox file under ``root``.

    The same rows :func:`split_mbox` gives for the files' bytes, without ever holding a
    whole file in one task: each file is cut into ``chunk_bytes`` ranges, and a task
    reads a range and the messages whose envelope line starts in it (reading on past
    the range only to finish its last message), so a file of any size is split by many
    tasks. A first, light pass counts the envelope lines of every range; a running sum
    over a file's ranges (one small row per range) gives each range the position of its
    first message, so the second pass writes final positions and message bytes are
    never shuffled. Files are read twice; nothing else is stored.
    """
    from mailyard.sources.maildir import list_tree
    listed = list_tree(spark, root)
    pieces = F.greatest(F.lit(1), F.ceil(F.col("length") / F.lit(chunk_bytes))).cast("long")
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("chunk")
    ranges = (listed.select("path", "length", chunk)
              .select("path", "chunk", (F.col("chunk") * chunk_bytes).alias("start"),
                      F.least((F.col("chunk") + 1) * chunk_bytes, F.col("length")).alias("end"),
                      "length"))
    tasks = max(spark.sparkContext.defaultParallelism, 1)
    spread = ranges.repartition(tasks, "path", "chunk")
    counts = spread.mapInArrow(_count_envelopes, "path string, chunk long, n long")
    earlier = Window.partitionBy("path").orderBy("chunk")
    offsets = counts.select("path", "chunk", (F.sum("n").over(earlier) - F.col("n")).alias("offset"))
    located = spread.join(offsets, ["path", "chunk"]).repartition(tasks, "path", "chunk")
    messages = located.mapInArrow(_split_ranges, "path string, position long, raw binary")
    person, folder = path_labels(F.col("path"))
    return messages.where(F.octet_length("raw") > 0).select(
        "path", F.col("position").cast("int"), person.alias("person"), folder.alias("folder"), "raw")
