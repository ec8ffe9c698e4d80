"""Address lists of From, Sender and To headers, as Spark column expressions.

An address list is a comma-separated run of entries. Commas inside a quoted string,
a comment ``(...)`` or an angle address ``<...>`` do not separate entries. A list with
an unbalanced quote, parenthesis or angle bracket cannot be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailyard.functions.headers import java_trim

# A comment may hold escaped characters and further comments, here up to four deep.
COMMENT = r"\((?:[^()\\]|\\.)*+\)"
for _ in range(3):
    COMMENT = r"\((?:[^()\\]|\\.|" + COMMENT + r")*+\)"

# What may stand before an angle address: quoted strings, comments and plain text.
BEFORE_ANGLE = r'^((?:"(?:[^"\\]|\\.)*+"|' + COMMENT + r'|[^"<(])*+)'

# One entry of an address list: quoted strings, comments, angle addresses and plain text.
ENTRY = r'(?:"(?:[^"\\]|\\.)*+"|' + COMMENT + r'|<[^<>]*>|[^,"()<>])++'

# A whole list made only of well-formed entries and commas.
WELL_FORMED_LIST = r"^(?:" + ENTRY + r"|,)*+$"

# Characters that force a display name to be quoted when it is written back.
NAME_SPECIALS = r'[\[\]\\()<>@,:;".]'

QUOTED_STRING = r'^"((?:[^"\\]|\\.)*)"$'


def is_well_formed(address_list: Column) -> Column:
    return address_list.rlike(WELL_FORMED_LIST)


def entries(address_list: Column) -> Column:
    """Trimmed, non-empty entries of an address list, in order."""
    raw_entries = F.regexp_extract_all(address_list, F.lit(ENTRY), 0)
    trimmed = F.transform(raw_entries, java_trim)
    return F.filter(trimmed, lambda e: e != F.lit(""))


def angle_or_whole(entry: Column) -> Column:
    """The text between an entry's first '<' and last '>', or the entry itself."""
    return F.when(entry.rlike("<.*>"), F.regexp_extract(entry, "<(.*)>", 1)).otherwise(entry)


def recipient_address(entry: Column) -> Column:
    """The address of one To entry: the text in its angle brackets, else the entry without comments."""
    plain = java_trim(F.regexp_replace(entry, COMMENT, ""))
    return F.when(entry.rlike("<.*>"), F.regexp_extract(entry, "<(.*)>", 1)).otherwise(plain)


def recipient_list(values: Column) -> Column:
    """Recipients from every value of one header (e.g. all To headers), in order.

    Each entry is reduced to the text inside its angle brackets when it has them, so
    display names are dropped. Repeats are kept. The list is empty when the header is
    absent or when any value is not a well-formed address list.
    """
    joined = F.array_join(values, ",")
    empty = F.array().cast("array<string>")
    return (F.when(F.size(values) == 0, empty)
            .when(~is_well_formed(joined), empty)
            .otherwise(F.transform(entries(joined), recipient_address)))


def _unquote(name: Column) -> Column:
    inner = F.regexp_extract(name, QUOTED_STRING, 1)
    return F.when(name.rlike(QUOTED_STRING), F.regexp_replace(inner, r"\\(.)", "$1")).otherwise(name)


def mailbox_parts(entry: Column) -> tuple[Column, Column]:
    """(name, addr) of one address entry; see :func:`render_mailbox`."""
    has_angle = entry.rlike(BEFORE_ANGLE + "<[^<>]*>")
    angle_addr = java_trim(F.regexp_extract(entry, BEFORE_ANGLE + "<([^<>]*)>", 2))
    angle_name = _unquote(java_trim(
        F.regexp_extract(entry, BEFORE_ANGLE + "<", 1)))
    has_comment = entry.rlike(COMMENT)
    comment_name = java_trim(F.regexp_replace(F.regexp_extract(entry, COMMENT, 0), r"\A\(|\)\z", ""))
    comment_addr = java_trim(F.regexp_replace(entry, COMMENT, ""))
    addr = (F.when(has_angle, angle_addr)
            .when(has_comment, comment_addr)
            .otherwise(entry))
    name = (F.when(has_angle, angle_name)
            .when(has_comment, comment_name)
            .otherwise(F.lit("")))
    return name, addr


def render_parts(name: Column, addr: Column) -> Column:
    """``addr`` or ``Name <addr>`` from :func:`mailbox_parts`; NULL for an empty address."""
    quoted = F.concat(F.lit('"'), F.regexp_replace(name, r'(["\\])', r"\\$1"), F.lit('"'))
    shown_name = F.when(name.rlike(NAME_SPECIALS), quoted).otherwise(name)
    rendered = (F.when(name == "", addr)
                .otherwise(F.concat(shown_name, F.lit(" <"), addr, F.lit(">"))))
    return F.when(addr == "", F.lit(None).cast("string")).otherwise(rendered)


def render_mailbox(entry: Column) -> Column:
    """Write one address entry as ``addr`` or ``Name <addr>``.

    ``Name <addr>`` and ``"Name" <addr>`` take the name before the angle address;
    ``addr (Name)`` takes the name from the comment. The name is quoted, with quotes
    and backslashes escaped, only when it holds a character that needs it. An entry
    whose address is empty gives NULL.
    """
    return render_parts(*mailbox_parts(entry))


def mailbox_source(from_values: Column, sender_values: Column) -> Column:
    """The address list the sender comes from: all From values, else all Sender values."""
    return (F.when(F.size(from_values) > 0, F.array_join(from_values, ","))
            .when(F.size(sender_values) > 0, F.array_join(sender_values, ",")))


def bare_address(sender: Column) -> Column:
    """A sender without its display name: the text inside its angle brackets, or all of it."""
    return angle_or_whole(sender)


def mail_address(text: Column) -> Column:
    """The address in a sender or recipient text, the same for all its spellings.

    That is the text in angle brackets, or all of it, trimmed and in lower case.
    """
    inner = F.when(text.rlike("(?s)<.*>"), F.regexp_extract(text, "(?s)<(.*)>", 1)).otherwise(text)
    return F.lower(java_trim(inner))
