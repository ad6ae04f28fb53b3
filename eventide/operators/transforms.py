"""Stateless transforms, keying and partition control.

Each takes Column expressions first; a Python callable is accepted as the
slow path and is run as an Arrow-batched pandas UDF, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def increment(value: Column) -> Column:
    """value + 1 as a 64-bit integer (no 32-bit wrap-around)."""
    return value.cast("long") + F.lit(1)


def parity(value: Column) -> Column:
    """'even' or 'odd'; Spark's % keeps the dividend's sign, so test for 0."""
    return F.when(value.isNull(), F.lit(None).cast("string")) \
        .when(value % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def is_even(value: Column) -> Column:
    return value % 2 == 0


def flat_map(df: DataFrame, outputs: Sequence[Column], keep: Sequence[str],
             pos_col: str = "pos", value_col: str = "value") -> DataFrame:
    """One output row per entry of ``outputs`` for every input row, with its
    0-based position; duplicates are kept.  Rows whose outputs are all null
    still produce rows (filter before calling to drop them)."""
    return df.select(*keep, F.posexplode(F.array(*outputs)).alias(pos_col, value_col))


def suffix_pair(text: Column, suffix: str = "!") -> list[Column]:
    """The text, then the text with ``suffix`` appended."""
    return [text, F.concat(text, F.lit(suffix))]


def numeric_fan(value: Column) -> list[Column]:
    """v, v + 1, v - 1 and 2v as 64-bit integers."""
    v = value.cast("long")
    return [v, v + 1, v - 1, v * 2]


def key_by(df: DataFrame, key: Column | str, partitions: int,
           partition_col: str | None = "partition_id") -> DataFrame:
    """Hash-partition rows by ``key`` into ``partitions`` partitions, so every
    row of one key is in one partition; optionally record the partition."""
    out = df.repartition(partitions, key)
    if partition_col:
        out = out.withColumn(partition_col, F.spark_partition_id())
    return out


def tag_partition(df: DataFrame, value_col: str, out_col: str = "label") -> DataFrame:
    """Label each value with the index of the task that processed it."""
    return df.withColumn(out_col, F.format_string("Partition %d: %d",
                                                  F.spark_partition_id(), F.col(value_col)))


def set_job_parallelism(spark, n: int) -> None:
    """Run every following shuffle of the session on ``n`` tasks (adaptive
    execution may still merge small partitions)."""
    spark.conf.set("spark.sql.shuffle.partitions", str(n))


def with_parallelism(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Run the following operators on ``n`` parallel tasks.

    ``shuffle=False`` only narrows (coalesce) and never widens."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def map_rows(df: DataFrame, fn: Callable, out_col: str,
             return_type: DataType | str | None = None,
             inputs: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col`` = fn(...) for every row.

    ``fn`` taking Columns and returning a Column stays in the JVM.  With
    ``return_type`` given, ``fn`` is a pandas function of the ``inputs``
    Series and runs as a vectorised pandas UDF.
    """
    if return_type is None:
        return df.withColumn(out_col, fn(*[F.col(c) for c in inputs]))
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out_col, udf(*[F.col(c) for c in inputs]))


def filter_rows(df: DataFrame, predicate: Callable, inputs: Sequence[str] = (),
                vectorised: bool = False) -> DataFrame:
    """Keep rows where ``predicate`` is true (null counts as false)."""
    if not vectorised:
        return df.where(F.coalesce(predicate(*[F.col(c) for c in inputs]), F.lit(False)))
    udf = F.pandas_udf(predicate, "boolean")
    return df.where(F.coalesce(udf(*[F.col(c) for c in inputs]), F.lit(False)))


def flat_map_rows(df: DataFrame, fn: Callable, keep: Sequence[str],
                  element_type: DataType | str | None = None,
                  inputs: Sequence[str] = (), out_col: str = "value",
                  pos_col: str = "pos") -> DataFrame:
    """Zero or more output rows per input row.

    ``fn`` returns an array Column (JVM path) or, with ``element_type``, is a
    pandas function returning a Series of lists (vectorised UDF); each array
    element becomes a row with its position.
    """
    if element_type is None:
        arr = fn(*[F.col(c) for c in inputs])
    else:
        arr = F.pandas_udf(fn, f"array<{element_type}>" if isinstance(element_type, str)
                           else element_type)(*[F.col(c) for c in inputs])
    return df.select(*keep, F.posexplode(arr).alias(pos_col, out_col))


def table_function(fn: Callable[..., Iterable[tuple]], return_type: StructType | str):
    """A user function that gives any number of rows for one call, as a table function.

    Register it with ``spark.udtf.register(name, function)`` and call it in SQL
    as ``FROM t, LATERAL name(t.column)``, or use it in ``lateral_rows``."""
    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    return F.udtf(Rows, returnType=return_type)


def lateral_rows(df: DataFrame, function, inputs: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Every row of ``df`` joined to the rows that a table function gives for it;
    rows it gives nothing for are dropped."""
    joined = df.lateralJoin(function(*[F.col(c).outer() for c in inputs]))
    return joined.select(*keep, *joined.columns[len(df.columns):])
