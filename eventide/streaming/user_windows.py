"""User-defined aggregates over the event-time windows of a stream.

Accumulators are stored between steps, so a window may fill over any number of
them: new values are folded into accumulators of their own, which are then
merged with those that the step before left open.  A window is complete, and its
result final, once a row at or past its end was seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import tumbling_start_ms
from eventide.operators import windows
from eventide.session import work_dir
from eventide.sinks.files import read_batches, write_batch
from eventide.sources.tables import stream_table
from eventide.streaming.ordered import PRIOR, handle_in_order, last_step, latest_time


def add_to_windows(source: DataFrame, base: str, order: str, keys: Sequence[str], time_ms: str,
                   value: str, size_ms: int, aggregator: windows.Aggregator,
                   only: str = "true") -> None:
    """Handle the rows of the stream ``source`` that are new since the last call.

    Rows whose window ended at or before the greatest time of any row before
    them (by ``order``) are late and left out; so are those without a time.
    Rows that don't meet the condition ``only`` move the time on and add nothing."""
    group = [*keys, "_start"]

    def add_up(rows: DataFrame, step: int, previous: int | None) -> None:
        late = F.coalesce(windows.window_end_ms(F.col(time_ms), size_ms) <= F.col(PRIOR),
                          F.lit(False))
        parts = windows.user_accumulators(
            rows.where(~late & F.col(time_ms).isNotNull()).where(only)
            .withColumn("_start", tumbling_start_ms(F.col(time_ms), size_ms)),
            group, value, aggregator)
        if previous is not None:
            parts = parts.unionByName(
                source.sparkSession.read.parquet(f"{base}/windows/batch_id={previous}")
                .where("not _complete").drop("_complete"))
        complete = F.col("_start") + size_ms <= F.lit(latest_time(source.sparkSession, base, step))
        write_batch(windows.merge_accumulators(parts, group, aggregator)
                    .withColumn("_complete", F.coalesce(complete, F.lit(False))),
                    f"{base}/windows", step)

    handle_in_order(source, base, order, add_up, time=time_ms)


def window_results(spark: SparkSession, base: str, keys: Sequence[str], size_ms: int,
                   aggregator: windows.Aggregator, out_col: str = "total",
                   still_open: bool = True) -> DataFrame:
    """The results of all complete windows, and with ``still_open`` also what the
    others hold so far."""
    found = read_batches(spark, f"{base}/windows").where("_complete")
    if still_open:
        found = found.unionByName(spark.read.parquet(
            f"{base}/windows/batch_id={last_step(spark, base)}").where("not _complete"))
    return windows.user_results(found, [*keys, "_start"], aggregator, out_col).select(
        *keys, F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(size_ms)).alias("window_end"), out_col)


def udaf_window_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Quantity per symbol and five-second window through a user-defined
    aggregate, over the ticks that have arrived."""
    base = out_dir or work_dir(spark, "udaf_window_stream")
    ticks = stream_table(spark, folder, "trade_ticks", max_files_per_trigger) \
        .select("seq", "symbol", "quantity", "ts_ms")
    aggregator = windows.Aggregator()
    add_to_windows(ticks, base, "seq", ["symbol"], "ts_ms", "quantity", 5000, aggregator,
                   only="symbol is not null and quantity is not null")
    return window_results(spark, base, ["symbol"], 5000, aggregator)
