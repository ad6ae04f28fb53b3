"""Helpers that the text and vector operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import work_dir

#: Rows of two or three numbers that a broadcast may hold (some tens of MB).
BROADCAST_ROWS = 500_000
#: Bits that stand for the keys of a table, in blocks of one row each.
_BITS, _BLOCK = 1 << 26, 1 << 15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its own tasks and never the steps before."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast when it has at most ``max_rows`` rows.

    The rows are counted, so pass a stored table.  A larger one is returned
    as it is and joins by a shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def set_apart(docs: DataFrame, keys: list[str], few: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(near, others): the rows of ``docs`` whose ``keys`` may be in ``few``, and
    those whose keys are not.

    ``few`` has the keys as its only columns.  All tasks get one bit for each
    hash of a key, 8 MB at most, so that whole texts need not be shuffled to
    find out that nothing is joined to them.  Join ``near`` by its keys: now and
    then another key has the same bit.
    """
    block, bits, bit = spare_names(docs, "block", "bits", "bit")
    place = lambda cols: F.pmod(F.xxhash64(*cols), F.lit(_BITS))
    found = stored(few.select(place(few.columns).alias("bit")).groupBy(
        F.floor(F.col("bit") / _BLOCK).alias(block)).agg(
        F.bitmap_construct_agg(F.col("bit") % _BLOCK).alias(bits)), "bits")
    marked = docs.withColumn(bit, place(keys)) \
        .join(F.broadcast(found), F.floor(F.col(bit) / _BLOCK) == F.col(block), "left")
    byte = F.conv(F.hex(F.substring(bits, (F.floor(F.col(bit) % _BLOCK / 8) + 1).cast("int"),
                                    F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (F.col(bit) % 8).cast("int")) == 1, F.lit(False))
    return marked.where(hit).select(docs.columns), marked.where(~hit).select(docs.columns)


def spare_names(df: DataFrame, *names: str) -> tuple[str, ...]:
    """``names``, each with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    return tuple(next(n for n in ("_" * i + name for i in range(1, len(taken) + 2))
                      if n.lower() not in taken) for name in names)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once per row.

    Inside higher-order functions an expression is worked out again for each
    element; a bound one is not."""
    return F.element_at(F.transform(F.array(value), use), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """How many runs of characters other than spaces, tabs and line ends; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
