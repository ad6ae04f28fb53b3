"""Dropping repeated deliveries.

The platform's tables may deliver a row twice, and rows that share their key
are then identical.  So one row per key is the same as one row per distinct
row, which Spark plans as a hash aggregate on the row (combined map-side
before the shuffle).  ``dropDuplicates(keys)`` would instead keep the first
value of every other column, which for text columns falls back to a
sort-based aggregate: two full sorts of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key of a table whose rows sharing a key are identical.

    ``columns`` (default: all) are kept, together with the key columns, in
    the table's column order; projecting first keeps the scan pruned.
    """
    wanted = set(keys) | set(columns if columns is not None else df.columns)
    missing = set(keys) - set(df.columns)
    if missing:
        raise ValueError(f"key columns not in the table: {sorted(missing)}")
    return df.select(*[c for c in df.columns if c in wanted]).distinct()
