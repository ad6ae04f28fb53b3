"""Reads of a growing table that deliver each row once, however late it commits.

A database gives out ids at insert, but a row only shows once its transaction
has committed: ids far below the greatest may appear at any time.  So the
cursor is not one id but all ids handled so far.

* Where whole ranges of ids are handled, later reads skip them in the scan (or
  in the database), so they look only at ids that are still open.
* Of the open ranges a read first takes just the ids.  It then fetches the rows
  of new ones, and skips the ranges that have none.

``begin_read`` fixes the ids of a read before anything is done with them, and
``commit_read`` ends it.  A read that stops in between is taken up with the same
ids, and nothing it did not finish counts as handled.

Any DataFrame with an id column will do: a Parquet table, or a database table
from ``spark.read.jdbc``, which gets the same filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.sinks.files import batch_numbers, write_once

#: Ids are summed up in blocks of this size.
BLOCK = 8192
#: Filters name the longest ranges, at most so many; others are read and compared.
RANGES = 100


def outside(rows: DataFrame, id_col: str, ranges: list[tuple[int, int]]) -> DataFrame:
    """``rows`` without those whose id is in one of ``ranges`` (both ends included)."""
    for low, high in ranges:
        rows = rows.where((F.col(id_col) < low) | (F.col(id_col) > high))
    return rows


def _longest(blocks: DataFrame) -> list[tuple[int, int]]:
    """The ids of the longest stretches of ``blocks`` (first, last)."""
    top = blocks.orderBy(F.col("first") - F.col("last")).limit(RANGES).collect()
    return [(r["first"] * BLOCK, r["last"] * BLOCK + BLOCK - 1) for r in top]


def closed_ranges(spark: SparkSession, base: str) -> list[tuple[int, int]]:
    """Ranges of which every id was handled."""
    if not batch_numbers(spark, f"{base}/cursor"):
        return []
    full = spark.read.parquet(f"{base}/cursor").groupBy("block") \
        .agg(F.sum("ids").alias("ids")).where(F.col("ids") == BLOCK)
    stretch = F.col("block") - F.row_number().over(Window.orderBy("block"))
    return _longest(full.withColumn("stretch", stretch).groupBy("stretch")
                    .agg(F.min("block").alias("first"), F.max("block").alias("last")))


def last_read(spark: SparkSession, base: str) -> int:
    """The number of the last committed read; -1 when there is none."""
    return max(batch_numbers(spark, f"{base}/cursor"), default=-1)


def _block(id_col: str):
    return F.floor(F.col(id_col) / BLOCK)


def _rows_of(rows: DataFrame, id_col: str, new: DataFrame) -> DataFrame:
    """The rows whose id is in ``new``; ranges without any are skipped."""
    low, high = new.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return rows.where(F.lit(False))
    before = F.lag("block").over(Window.orderBy("block"))
    gaps = new.select(_block("id").alias("block")).distinct() \
        .select((before + 1).alias("first"), (F.col("block") - 1).alias("last")) \
        .where(F.col("first") <= F.col("last"))
    near = outside(rows.where(F.col(id_col).between(low, high)), id_col, _longest(gaps))
    return near.join(new.withColumnRenamed("id", id_col), id_col, "left_semi") \
        .select(rows.columns)


def begin_read(rows: DataFrame, id_col: str, base: str) -> tuple[int, DataFrame]:
    """(number, rows) of the next read: each row that no committed read delivered.

    What was handled is kept below ``base``.  Rows that share an id are copies,
    of which one is delivered; rows without an id are left out.
    """
    spark = rows.sparkSession
    last = last_read(spark, base)
    closed = closed_ranges(spark, base)
    ids = outside(rows.select(F.col(id_col).cast("long").alias("id")).where("id is not null"),
                  "id", closed).distinct()
    if last >= 0:
        handled = spark.read.parquet(f"{base}/ids").where(F.col("run") <= last)
        ids = ids.join(outside(handled, "id", closed).select("id"), "id", "left_anti")
    path = f"{base}/ids/run={last + 1}"
    write_once(ids, path)
    new = spark.read.schema("id long").parquet(path)
    return last + 1, drop_copies(_rows_of(rows, id_col, new), [id_col])


def commit_read(spark: SparkSession, base: str, number: int) -> None:
    """Count the ids of read ``number`` as handled."""
    ids = spark.read.schema("id long").parquet(f"{base}/ids/run={number}")
    write_once(ids.groupBy(_block("id").alias("block")).agg(F.count("*").alias("ids")),
               f"{base}/cursor/run={number}")


def copy_new_rows(rows: DataFrame, id_col: str, base: str) -> int:
    """Append what is new in ``rows`` to the copy kept below ``base``; the read's number."""
    number, new = begin_read(rows, id_col, base)
    write_once(new, f"{base}/copy/run={number}")
    commit_read(rows.sparkSession, base, number)
    return number


def copied_rows(spark: SparkSession, base: str) -> DataFrame:
    """The copy, with the number of the read that delivered each row as ``run``."""
    return spark.read.parquet(f"{base}/copy").where(F.col("run") <= last_read(spark, base))
