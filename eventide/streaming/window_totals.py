"""Five-second tumbling quantity sums per symbol over the tick stream.

A tick is late when its window ends at or before the greatest event time of
any earlier tick.  So a window is complete once a tick at or past its end was
seen, and is then written once.  Windows still open after a step are carried
into the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import tumbling_start_ms
from eventide.operators.windows import window_end_ms
from eventide.session import work_dir
from eventide.sinks.files import read_batches, write_batch
from eventide.sources.tables import stream_table
from eventide.streaming.ordered import PRIOR, handle_in_order, last_step, latest_time


def symbol_window_totals_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                                size_ms: int = 5000, end_of_input: bool = True,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Handle the ticks that are new since the last run with ``out_dir`` and
    return the windows so far.  With ``end_of_input`` those still open are
    returned too; a later run may add to them all the same."""
    base = out_dir or work_dir(spark, "symbol_window_totals_stream")
    source = stream_table(spark, folder, "trade_ticks", max_files_per_trigger) \
        .select("seq", "symbol", "quantity", "ts_ms")

    def add_up(ticks: DataFrame, step: int, previous: int | None) -> None:
        late = F.coalesce(window_end_ms(F.col("ts_ms"), size_ms) <= F.col(PRIOR), F.lit(False))
        sums = ticks.where(~late & F.col("symbol").isNotNull() & F.col("quantity").isNotNull()) \
            .groupBy("symbol", tumbling_start_ms(F.col("ts_ms"), size_ms).alias("start")) \
            .agg(F.sum(F.col("quantity").cast("long")).alias("total"))
        if previous is not None:
            still_open = spark.read.parquet(f"{base}/windows/batch_id={previous}") \
                .where("not complete").drop("complete")
            sums = sums.unionByName(still_open).groupBy("symbol", "start") \
                .agg(F.sum("total").alias("total"))
        complete = F.col("start") + size_ms <= F.lit(latest_time(spark, base, step))
        write_batch(sums.withColumn("complete", F.coalesce(complete, F.lit(False))),
                    f"{base}/windows", step)

    handle_in_order(source, base, "seq", add_up, time="ts_ms")
    windows = read_batches(spark, f"{base}/windows").where("complete")
    if end_of_input:
        windows = windows.unionByName(spark.read.parquet(
            f"{base}/windows/batch_id={last_step(spark, base)}").where("not complete"))
    return windows.select("symbol", F.timestamp_millis("start").alias("window_start"),
                          F.timestamp_millis(F.col("start") + size_ms).alias("window_end"),
                          "total")
