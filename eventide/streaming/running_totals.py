"""Per-symbol running totals over the tick stream, one output per tick.

Each step adds up its own ticks with a scan that splits busy symbols, on top
of every symbol's total after the step before.  No tick is dropped for
lateness.  ``symbol_running_totals`` handles what has arrived in one step;
``symbol_running_totals_live`` keeps running, and ticks that overtook others
wait for them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import scan
from eventide.session import work_dir
from eventide.sinks.files import batch_numbers, read_batches, write_batch
from eventide.sources.tables import stream_table
from eventide.streaming.ordered import handle_in_order
from eventide.streaming.reordered import follow_in_order, waiting_rows


TICKS = ["seq", "symbol", "quantity"]


def _totals(ticks: DataFrame, base: str, previous: int | None) -> DataFrame:
    """(seq, symbol, total) of ``ticks`` on top of the totals after step ``previous``."""
    totals = scan.running_sum(ticks, "seq", "quantity", "total", partition_by=["symbol"])
    if previous is not None:
        carried = ticks.sparkSession.read.parquet(f"{base}/carried/batch_id={previous}")
        totals = totals.join(carried, "symbol", "left").withColumn(
            "total", F.col("total") + F.coalesce("carried", F.lit(0)))
    return totals.select("seq", "symbol", "total")


def _add_up(base: str) -> Callable[[DataFrame, int, int | None], None]:
    def add_up(ticks: DataFrame, step: int, previous: int | None) -> None:
        ticks = ticks.where(F.col("symbol").isNotNull())
        sums = ticks.groupBy("symbol").agg(
            F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("carried"))
        if previous is not None:
            carried = ticks.sparkSession.read.parquet(f"{base}/carried/batch_id={previous}")
            sums = sums.unionByName(carried).groupBy("symbol").agg(
                F.sum("carried").alias("carried"))
        write_batch(_totals(ticks, base, previous), f"{base}/totals", step)
        write_batch(sums, f"{base}/carried", step)
    return add_up


def symbol_running_totals(spark: SparkSession, folder: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Handle the ticks that are new since the last run with ``out_dir`` and
    return (seq, symbol, total) for all ticks so far."""
    base = out_dir or work_dir(spark, "symbol_running_totals")
    source = stream_table(spark, folder, "trade_ticks", max_files_per_trigger) \
        .where(F.col("symbol").isNotNull()).select(*TICKS)
    handle_in_order(source, base, "seq", _add_up(base))
    return read_batches(spark, f"{base}/totals")


def follow_running_totals(ticks: DataFrame, base: str, first: int = 0,
                          patience: float | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start a query that adds each tick to its symbol's total once no earlier
    tick is missing; see ``reordered.follow_in_order``."""
    return follow_in_order(ticks.select(*TICKS), base, "seq", _add_up(base), first, patience,
                           processing_time)


def totals_so_far(spark: SparkSession, base: str) -> DataFrame:
    """(seq, symbol, total) for all ticks that have arrived.

    Ticks that still wait for earlier ones have the total of what is there.
    Those change once the missing ticks come."""
    waiting = waiting_rows(spark, base, "seq")
    if waiting is None:
        return spark.createDataFrame([], "seq long, symbol string, total long")
    last = batch_numbers(spark, f"{base}/carried")[-1]
    return read_batches(spark, f"{base}/totals").unionByName(
        _totals(waiting.where(F.col("symbol").isNotNull()), base, last))


def symbol_running_totals_live(spark: SparkSession, folder: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = 1) -> DataFrame:
    """Follow the ticks as they arrive, file by file, until all present ones are
    in, and return (seq, symbol, total) for them."""
    base = out_dir or work_dir(spark, "symbol_running_totals_live")
    query = follow_running_totals(stream_table(spark, folder, "trade_ticks", max_files_per_trigger),
                                  base, processing_time="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return totals_so_far(spark, base)
