"""Splitting a raw RFC 822 message into its header block and content, and reading header values.

All functions return Spark column expressions, so parsing runs inside the JVM's
generated code; no message ever crosses into Python for these steps.

Bytes are never decoded as UTF-8 where that could fail: the raw message is viewed as
ISO-8859-1, which maps each byte to one character, so character offsets equal byte
offsets and any byte sequence is accepted. Only the header block is then reinterpreted
as UTF-8 (invalid sequences become U+FFFD) to read header text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The header block ends at the first empty line (LF or CRLF). A message that starts
# with an empty line has an empty header block.
HEADER_END = r"(?:\A|\r?\n)\r?\n"

# A line that starts with a space or tab continues the header above it (folding).
FOLDED_BREAK = r"\r?\n(?=[ \t])"

# Bytes 0x00 to 0x20 at either end, the characters Java's String.trim removes.
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


# Bytes searched for the end of the header block before the whole message is decoded.
# Header blocks almost always end well inside it; when one does not (a long header or
# none at all), the whole message is searched, so the result never depends on it.
HEADER_WINDOW = 16384


def _separator(text: Column, position: Column) -> Column:
    """Length of the empty line found at ``position``: read from the characters there, so the
    rest of the text is never copied. A match at the very start is the empty-header case
    (one line break)."""
    at_start = F.length(F.regexp_extract(F.substring(text, 1, 2), r"^(\r?\n)", 1))
    later = F.length(F.regexp_extract(F.substr(text, position, F.lit(4)), r"^(\r?\n\r?\n)", 1))
    return F.when(position == 1, at_start).otherwise(later)


def header_window(raw: Column) -> Column:
    """The first :data:`HEADER_WINDOW` bytes of a raw message as ISO-8859-1 text."""
    return F.decode(F.substring(raw, 1, HEADER_WINDOW), "ISO-8859-1")


def header_end(text: Column) -> Column:
    """1-based position where the empty line ending the header block starts; 0 if none."""
    return F.regexp_instr(text, F.lit(HEADER_END))


def split_at(raw: Column, window: Column, position: Column) -> Column:
    """``struct(header, size)`` from :func:`header_window` and its :func:`header_end`.

    The header block is ISO-8859-1 text; the size counts the bytes after the empty line,
    0 when there is none. A match inside the window is the same match the whole message
    gives (the separator has no look-ahead), so the content is never decoded; only
    messages without a match in the window are searched whole.
    """
    total = F.octet_length(raw)
    whole = F.decode(raw, "ISO-8859-1")
    whole_position = header_end(whole)
    head = (F.when(position > 0, F.substr(window, F.lit(1), position - 1))
            .when(whole_position > 0, F.substr(whole, F.lit(1), whole_position - 1))
            .otherwise(whole))
    size = (F.when(position > 0, total - (position - 1) - _separator(window, position))
            .when(whole_position > 0,
                  total - (whole_position - 1) - _separator(whole, whole_position))
            .otherwise(F.lit(0)))
    return F.struct(head.alias("header"), size.cast("long").alias("size"))


def split_raw(raw: Column) -> Column:
    """:func:`split_at` in one expression (the parser stages the same steps as columns)."""
    window = header_window(raw)
    return split_at(raw, window, header_end(window))


def header_block(parts: Column) -> Column:
    """The header block of :func:`split_raw` as UTF-8 text, folded lines joined."""
    as_utf8 = F.make_valid_utf8(F.encode(parts["header"], "ISO-8859-1").cast("string"))
    return F.regexp_replace(as_utf8, FOLDED_BREAK, "")


def content_size(parts: Column) -> Column:
    """Bytes after the empty line that ends the header block; 0 when there is none."""
    return parts["size"]


def header_values(header: Column, name: str) -> Column:
    """Every value of header ``name`` in order, as an array; header names ignore case.

    The value starts after the colon and any spaces or tabs; trailing white space stays.
    Lines are anchored at their start, so ``X-To`` never counts as ``To``.
    """
    pattern = r"(?imd)^" + name + r":[ \t]*([^\r\n]*)"
    return F.regexp_extract_all(header, F.lit(pattern), 1)


def header_lines(header: Column, names: list[str]) -> Column:
    """Every ``Name: value`` line of the given headers, in order, from one scan of the block.

    Reading all needed headers in one regular-expression pass costs one scan of the
    header block instead of one per header; :func:`values_of` then picks one header's
    values from this short array.
    """
    pattern = r"(?imd)^(?:" + "|".join(names) + r"):[^\r\n]*"
    return F.regexp_extract_all(header, F.lit(pattern), 0)


def values_of(lines: Column, name: str) -> Column:
    """The values of header ``name`` (case-insensitive) among :func:`header_lines`."""
    named = F.filter(lines, lambda line: F.lower(F.substring_index(line, ":", 1)) == name.lower())
    return F.transform(named, lambda line: F.regexp_replace(line, r"^[^:]*:[ \t]*", ""))


def java_trim(text: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(text, EDGE_CONTROL, "")
