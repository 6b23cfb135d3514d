"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key, and the separator
# between parts; keys must use these to equal keys built elsewhere.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def surrogate_key(*columns: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'.

    A NULL part becomes a fixed marker text, so a key is never NULL.  Part
    order matters and the separator is not escaped, so ('a-b', 'c') and
    ('a', 'b-c') collide; feed it integers, strings and dates, whose text
    form is stable.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TEXT))
        for c in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
