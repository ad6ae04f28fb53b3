"""A generated table released as a stream at a given pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sinks.files import batch_numbers, read_batches, write_batch, write_once
from eventide.sources.literal import generated_table
from eventide.sources.tables import read_table
from eventide.streaming.common import run


def generated_names_stream(spark: SparkSession, folder: str, first: int = 1, last: int = 1000,
                           rows_per_second: int = 10, out_dir: str | None = None) -> DataFrame:
    """Ids ``first``..``last`` with random names drawn from the login user ids,
    at most ``rows_per_second`` at a time; ends after the last id.

    The names are drawn once, before the first id is released.  A micro-batch
    starts every second and its number says which ids it releases, so a run
    that stops is taken up where it was.
    """
    base = out_dir or work_dir(spark, "generated_names_stream")
    logins = read_table(spark, folder, "login_events")
    write_once(generated_table(logins, "user_id", first, last).toDF("id", "name"), f"{base}/names")
    names = spark.read.schema("id int, name string").parquet(f"{base}/names")
    if first > last or names.isEmpty():
        return names
    ids = spark.readStream.format("rate-micro-batch") \
        .option("rowsPerBatch", rows_per_second).option("numPartitions", 1).load() \
        .select((F.col("value") + first).cast("int").alias("id")).where(F.col("id") <= last)
    final = (last - first) // rows_per_second

    def release(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= final:
            write_batch(batch.join(names, "id"), f"{base}/released", batch_id)

    query = run(ids.writeStream.foreachBatch(release), f"{base}/checkpoints/released",
                available_now=False, processing_time="1 second")
    try:
        while final not in batch_numbers(spark, f"{base}/released"):
            if query.awaitTermination(1):  # raises what stopped the query
                raise RuntimeError("the stream was stopped before its last id")
    finally:
        query.stop()
    return read_batches(spark, f"{base}/released")
