"""Streams that keep running and handle their rows in order, however they arrive.

Files may bring later rows before earlier ones.  Rows behind a gap in the order
column wait in a buffer until the gap is filled, or until one of them has waited
too long.  Every micro-batch handles what has become complete, as a plain
distributed job on top of what earlier ones left.

The buffer is the stored arrivals themselves: a row is written when it comes and
when it is handled, however many micro-batches it waits for.  Nothing can become
complete before the first missing row comes, so only then are waiting rows read.

A micro-batch first stores its rows and how far it will go, and then handles
what is complete.  One that is repeated after a stop finds both and goes as far.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sinks.files import batch_numbers, write_batch
from eventide.streaming.common import run

#: Numbers whose presence one bitmap of Spark's bitmap functions holds.
_BLOCK = 1 << 15
#: Blocks that are looked at ahead of a filled gap; doubled while none has another gap.
_AHEAD = 32
_PROGRESS = "next long, waiting array<struct<number long, last long, came double>>"
Handle = Callable[[DataFrame, int, int | None], None]


class _Arrival(NamedTuple):
    """A micro-batch with waiting rows: its number, its last row's, and when it came."""
    number: int
    last: int
    came: float


def follow_in_order(source: DataFrame, base: str, order: str, handle: Handle, first: int = 0,
                    patience: float | None = None,
                    processing_time: str | None = None) -> StreamingQuery:
    """Start a query that gives ``handle`` each row of ``source`` once, in order.

    ``order`` numbers the rows from ``first`` without gaps; rows that share a
    number are copies.  ``handle(rows, number, previous)`` gets the rows that no
    missing one precedes any more, the number of this micro-batch and of the one
    before (None at first); it writes its results with ``write_batch``.

    A row that has waited for ``patience`` seconds is handled with all before
    it, at the next arrival; without ``patience`` it waits for as long as it
    takes.  Rows that come after they were given up are stored in ``late``.
    Without ``processing_time`` the query ends when nothing new is left.
    """
    def take(batch: DataFrame, number: int) -> None:
        _handle_complete(batch, number, base, order, handle, first, patience)

    return run(source.writeStream.foreachBatch(take), f"{base}/checkpoints/followed",
               available_now=processing_time is None, processing_time=processing_time)


def _progress(spark: SparkSession, base: str, number: int) -> tuple[int, list[_Arrival]]:
    """The first number not handled up to micro-batch ``number``, and where rows wait."""
    row = spark.read.schema(_PROGRESS).parquet(f"{base}/next/batch_id={number}").first()
    return row.next, [_Arrival(*arrival) for arrival in row.waiting]


def _arrived(spark: SparkSession, base: str, numbers: list[int]) -> DataFrame:
    return spark.read.parquet(*[f"{base}/arrived/batch_id={n}" for n in numbers])


def waiting_rows(spark: SparkSession, base: str, order: str) -> DataFrame | None:
    """The rows that still wait for earlier ones; None before the first micro-batch."""
    done = batch_numbers(spark, f"{base}/next")
    if not done:
        return None
    start, waiting = _progress(spark, base, done[-1])
    return _arrived(spark, base, [w.number for w in waiting] or done[-1:]) \
        .where(F.col(order) >= start).distinct()


def _handle_complete(batch: DataFrame, number: int, base: str, order: str, handle: Handle,
                     first: int, patience: float | None) -> None:
    spark = batch.sparkSession
    begun = batch_numbers(spark, f"{base}/next")
    previous = max((n for n in begun if n < number), default=None)
    start, waiting = (first, []) if previous is None else _progress(spark, base, previous)
    # in order, so that a later look at a few numbers skips the other rows
    write_batch(batch.sortWithinPartitions(order), f"{base}/arrived", number)
    came = _arrived(spark, base, [number])
    low, last, fills = came.agg(F.min(order), F.max(order), F.max(F.col(order) == start)).first()
    if last is not None and last >= start:
        waiting = [*waiting, _Arrival(number, last, time.time())]
    rows = _arrived(spark, base, [w.number for w in waiting] or [number])
    if number not in begun:
        stop = _first_missing(rows, order, start) if fills else start
        if patience is not None:
            given_up = max((w.last for w in waiting if w.came <= time.time() - patience),
                           default=stop - 1)
            if given_up >= stop:
                stop = _first_missing(rows, order, given_up + 1)
        left = [tuple(w) for w in waiting if w.last >= stop]
        write_batch(spark.createDataFrame([(stop, left)], _PROGRESS).coalesce(1),
                    f"{base}/next", number)
    stop, _ = _progress(spark, base, number)
    complete = rows if stop > start else came
    write_batch(complete.where((F.col(order) >= start) & (F.col(order) < stop)).distinct(),
                f"{base}/handled", number)
    if low is not None and low < start:
        _set_late_aside(came.where(F.col(order) < start).distinct(), base, number, order)
    handle(spark.read.parquet(f"{base}/handled/batch_id={number}"), number, previous)


def _first_missing(rows: DataFrame, order: str, start: int) -> int:
    """The first number from ``start`` on that none of ``rows`` has."""
    def blocks(count: int) -> DataFrame:
        place = F.col(order) - F.lit(start)
        return rows.where(F.col(order).between(start, start + count * _BLOCK - 1)) \
            .groupBy(F.floor(place / _BLOCK).alias("block")) \
            .agg(F.bitmap_construct_agg(place % _BLOCK).alias("bits"))

    ahead, full = _AHEAD // 2, _AHEAD // 2
    while full == ahead:
        ahead *= 2
        whole = {r.block for r in blocks(ahead).where(F.bitmap_count("bits") == _BLOCK)
                 .select("block").collect()}
        full = next(i for i in range(ahead + 1) if i not in whole)
        start += full * _BLOCK
    row = blocks(1).first()
    bits = int.from_bytes(row.bits, "little") if row else 0
    return start + (~bits & (bits + 1)).bit_length() - 1


def _set_late_aside(passed: DataFrame, base: str, number: int, order: str) -> None:
    """Store rows whose turn is over; copies of handled rows are left out."""
    low, high = passed.agg(F.min(order), F.max(order)).first()
    handled = passed.sparkSession.read.parquet(f"{base}/handled") \
        .where((F.col("batch_id") < number) & F.col(order).between(low, high))
    write_batch(passed.join(handled.select(order), order, "left_anti"), f"{base}/late", number)
