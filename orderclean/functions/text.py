"""Text comparison as the shop's database does it, and ids written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode collation that ignores letter case and accents and keeps every space significant,
# the way the shop's database compares text.
DB_COLLATION = "UNICODE_CI_AI"


def db_text_key(col: str | Column) -> Column:
    """A grouping key under which strings equal to the database compare equal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, DB_COLLATION)


def id_text(col: str | Column) -> Column:
    """An id written as plain digits (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint").cast("string")


def instant_text(col: str | Column) -> Column:
    """An instant written as 'YYYY-MM-DD HH:MM:SS'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
