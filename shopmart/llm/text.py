"""Column expressions for document texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a longest run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left as it is.

    A text without multi-byte characters takes Spark's fast ``lower``, which
    does the same there.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
