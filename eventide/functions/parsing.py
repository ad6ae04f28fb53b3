"""Strict text parsing.

Spark's casts trim white space and accept forms a strict integer parser
rejects, so the text is checked against a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def strict_int(text: Column) -> Column:
    """The text as a 32-bit integer, or null when it is not exactly one."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))
