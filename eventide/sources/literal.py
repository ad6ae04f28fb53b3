"""Literal, ranged and generated tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators import scan


def values_table(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A table from literal rows with a declared row type; nothing is inferred."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(list(rows), schema, verifySchema=True)


def with_row_type(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns renamed and cast to a declared row type, by name and in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Every 64-bit integer from ``first`` to ``last``, both included."""
    return spark.range(first, last + 1).select(F.col("id").alias("value"))


def generated_table(candidates: DataFrame, name_col: str, first: int, last: int,
                    seed: int | None = None) -> DataFrame:
    """ids ``first``..``last`` (INT), each with a name drawn at random from
    the distinct non-null values of ``candidates[name_col]``.

    The distinct names are numbered 0..n-1 without moving them to one task;
    each id draws an index and joins it to its name.
    """
    spark = candidates.sparkSession
    numbered = scan.dense_index(candidates, name_col, "_idx")
    n = numbered.agg(F.count(F.lit(1))).first()[0]
    if not n:
        return spark.createDataFrame([], "id INT, name STRING")
    ids = spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("id"),
        F.floor(F.rand(seed) * F.lit(n)).cast("long").alias("_idx"))
    return ids.join(numbered, on="_idx").select("id", F.col(name_col).alias("name"))


def rate_stream(spark: SparkSession, first: int, last: int, rows_per_second: int = 10) -> DataFrame:
    """A throttled stream of ids ``first``..``last`` (stops producing new ids
    after ``last``; the caller stops the query)."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select((F.col("value") + F.lit(first)).cast("int").alias("id"))
            .where(F.col("id") <= last))
