"""Replay-safe writes of batches to a folder of Parquet files.

A micro-batch or job run that is retried must not add its rows twice.  Each
attempt writes to a new folder that readers don't see, and commits by moving it
to the batch's own sub-folder ``<base>/batch_id=<n>``.  A sub-folder that exists
was committed before and is left alone.  Readers see the committed batches as
one table partitioned by ``batch_id``.  The move must be atomic, as it is on
HDFS and local disks; on object stores use a committer or table format that is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.session import path_exists


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _batch_names(spark: SparkSession, base: str) -> list[str]:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/*=*")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName().split("=")[1] for found in store.globStatus(pattern) or []]


def batch_numbers(spark: SparkSession, base: str) -> list[int]:
    """The numbers of all committed batches or runs of ``base``, in order."""
    return sorted(map(int, _batch_names(spark, base)))


def has_batches(spark: SparkSession, base: str) -> bool:
    """True when ``base`` holds a committed batch or run, numbered or named."""
    return bool(_batch_names(spark, base))


def move_into_place(spark: SparkSession, attempt: str, path: str) -> bool:
    """Commit an attempt's folder as ``path``; False when another attempt was first."""
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(target):
        return False
    if not store.rename(source, target):
        raise RuntimeError(f"{attempt} could not be moved to {path}")
    return True


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.

    Returns True when it wrote.  An attempt that stops at any point leaves
    only a folder that readers skip, and is redone; nothing is deleted.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return move_into_place(spark, attempt, path)


def write_batch(df: DataFrame, base: str, batch_id: int) -> bool:
    return write_once(df, f"{base}/batch_id={batch_id}")


def read_batches(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """All committed batches of ``base`` (without the batch_id column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", base).parquet(f"{base}/batch_id=*")
    return df.drop("batch_id") if "batch_id" in df.columns else df


def to_kafka(df: DataFrame, options: dict[str, str]) -> None:
    """Send keyed records to the topics that their column ``topic`` names."""
    df.select("topic", "key", "value").write.format("kafka").options(**options).save()


def publish_topic(df: DataFrame, target: str, batch_id: int,
                  kafka_options: dict[str, str] | None = None) -> None:
    """Publish keyed records (topic, key, value, ...) for one batch.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and friends) the rows
    go to Kafka, which is at-least-once: consumers key on the record id.
    Otherwise they go to a replay-safe Parquet folder with Kafka's columns.
    """
    if kafka_options:
        to_kafka(df, kafka_options)
    else:
        write_batch(df, target, batch_id)


def format_for_print(df: DataFrame, label: str | None = None) -> DataFrame:
    """One text line per record: ``label> {json}`` (or just the JSON)."""
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false"})
    line = F.concat(F.lit(f"{label}> "), body) if label else body
    return df.select(line.alias("line"))


def print_records(df: DataFrame, label: str | None = None, out=print) -> int:
    """Print every record, optionally behind a label, streaming partitions to
    the driver one at a time.  For streams use ``print_stream``."""
    count = 0
    for row in format_for_print(df, label).toLocalIterator():
        out(row.line)
        count += 1
    return count


def print_lines(rows: Iterator[Row]) -> None:
    """Print a partition's lines where they are."""
    for row in rows:
        print(row.line)


def print_stream(df: DataFrame, label: str | None = None, checkpoint: str | None = None):
    """Start a streaming query that prints each micro-batch to the console."""
    writer = format_for_print(df, label).writeStream.format("console") \
        .option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def collect_rows(df: DataFrame, prefetch: bool = False) -> Iterator[Row]:
    """Run the job and iterate over all its rows in the calling program.

    Rows arrive one partition at a time, so the driver holds at most one
    partition, not the whole result."""
    return df.toLocalIterator(prefetchPartitions=prefetch)


def foreach_record(df: DataFrame, fn: Callable[[Row], None]) -> None:
    """Hand each record to user code on the executors."""
    df.foreach(fn)


def foreach_partition(df: DataFrame, fn: Callable[[Iterator[Row]], None]) -> None:
    """Hand each partition's records to user code (for batched writes)."""
    df.foreachPartition(fn)


def fan_out(df: DataFrame, branches: dict[str, Column], keep: Sequence[str], path: str) -> None:
    """Feed every row of ``df`` to several branches, each with its own folder
    ``<path>/branch=<name>``, in one job that reads the input once.

    A branch is an array of the values it makes of a row, all branches with
    one type.  Each value is written with its place in the array (``pos``) and
    the columns ``keep``.
    """
    rows = F.array(*[F.struct(F.lit(name).alias("branch"), values.alias("values"))
                     for name, values in branches.items()])
    df.select(*keep, F.inline(rows)).select(*keep, "branch", F.posexplode("values")
                                            .alias("pos", "value")) \
        .write.partitionBy("branch").parquet(path)
