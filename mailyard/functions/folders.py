"""Folder labels: telling sent-mail folders from the others."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder labels that hold sent mail, compared after lower-casing and dropping a
# leading '_' or '.' ('_sent_mail', '.Sent', 'sent_items').
SENT_FOLDER_PATTERN = r"^sent([_ ]?(mail|items))?$"


def is_sent_folder(folder: Column) -> Column:
    """True for sent-mail folder labels; false for the others and for NULL."""
    name = F.regexp_replace(F.lower(F.coalesce(folder, F.lit(""))), r"^[_.]+", "")
    return name.rlike(SENT_FOLDER_PATTERN)
