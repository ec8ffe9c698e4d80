"""Subjects: RFC 2047 decoding and the thread a subject belongs to."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailyard.functions.headers import EDGE_CONTROL

# A leading run of reply markers and bracketed tags: each piece is either '[' up to the
# first ']' or the exact text 'Re:', with the white space after it. Case-sensitive, so
# 'RE:', 'FW:' and 'Fwd:' stay. The rest of the line, up to a line break, is the thread.
THREAD_PATTERN = r"^(?:\[[^\]]*\]\s*+|Re:\s*+)*+([^\r\n]*)"


_DECODER = []


def _decoder():
    """The RFC 2047 decoding pandas UDF, built once.

    The function is defined inside this factory so that it is shipped to executors by
    value and needs nothing but the standard library there.
    """
    if not _DECODER:
        def decode_all(values: pd.Series) -> pd.Series:
            import binascii
            import quopri
            import re

            word = re.compile(r"=\?([^?*\s]+)(?:\*[^?\s]*)?\?([BbQq])\?([^?\s]*)\?=")
            # White space between two encoded words belongs to neither.
            any_word = r"=\?[^?\s]+\?[BbQq]\?[^?\s]*\?="
            run = re.compile(rf"{any_word}(?:\s+{any_word})*")

            def decode_run(found):
                parts = []
                for charset, kind, data in word.findall(found[0]):
                    try:
                        "".encode(charset)
                        raw = (binascii.a2b_base64(data + "=" * (-len(data) % 4)) if kind in "Bb"
                               else quopri.decodestring(data.encode(), header=True))
                    except (binascii.Error, LookupError, ValueError):
                        return found[0]
                    # A character may be split over two words of one character set.
                    if parts and parts[-1][0] == charset.lower():
                        parts[-1] = (parts[-1][0], parts[-1][1] + raw)
                    else:
                        parts.append((charset.lower(), raw))
                return "".join(raw.decode(charset, "replace") for charset, raw in parts)

            def decode_one(text):
                return None if text is None else run.sub(decode_run, text)
            return values.map(decode_one)
        _DECODER.append(F.pandas_udf(decode_all, T.StringType()))
    return _DECODER[0]


def decode_encoded_words(subject: Column) -> Column:
    """Decode RFC 2047 encoded words (``=?charset?Q|B?...?=``) in a header value.

    Spark has no RFC 2047 decoder, so this is the one Python step of parsing. Only
    values that contain ``=?`` are sent to it (others go as NULL and cost nothing but
    the Arrow null mask); plain values pass through unchanged. Bytes that don't fit the
    named character set become U+FFFD; words of an unknown set stay as written.
    """
    decoded = _decoder()(F.when(subject.contains("=?"), subject))
    return F.when(subject.contains("=?"), decoded).otherwise(subject)


def thread_of(subject: Column) -> Column:
    """The thread of a subject: leading 'Re:' and '[tag]' pieces removed, rest of the line, trimmed.

    A missing subject gives the empty string.
    """
    rest = F.regexp_extract(F.coalesce(subject, F.lit("")), THREAD_PATTERN, 1)
    return F.regexp_replace(rest, EDGE_CONTROL, "")
