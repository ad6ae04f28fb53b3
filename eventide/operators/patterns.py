"""Sequence patterns: consecutive events of one key that satisfy steps in order.

A match is k consecutive events e1..ek of one key, in (time, seq) order,
where event ei satisfies step i.  Events that satisfy no step still sit
between others and break adjacency, so nothing is filtered out before
matching.  Overlapping matches are all reported.

Batch plan.  Most keys have few events, and each of these is matched in one
task.  The busiest keys are cut into time buckets, so that each is spread over
many tasks.  Such a bucket needs the k-1 events that precede it: every
non-empty bucket publishes its last k-1 events (a top-(k-1) per group, which
Spark limits map-side), and a window over the small per-bucket table gives
each bucket the last k-1 events of the k-1 non-empty buckets before it.
Those context events are added to the bucket, and ``lag`` over
(bucket, time, seq) finds the matches.  The result is exact for any bucket
width and any choice of busy keys.

When matches have a time limit, an event only matters for that long.  Then all
keys are cut into buckets, and events near the end of a bucket also go to the
next, so that one shuffle brings together all that a match can hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 15 * 60 * 1000
#: The most keys that are cut into buckets.  A busy key beyond them has less
#: than a thousandth of the events.
BUSY_KEYS = 1000
#: Keys with no more events than this are matched in one piece.
BUSY_EVENTS = 1000


def _busy_keys(events: DataFrame, key: str, busy_events: int) -> DataFrame:
    """The keys to cut (``_busy``).  Counts are exact and ties are ordered by
    key, so the answer is the same wherever the plan asks again."""
    return (events.groupBy(F.col(key).alias("_busy")).agg(F.count(F.lit(1)).alias("_events"))
            .where(F.col("_events") > busy_events)
            .orderBy(F.desc("_events"), "_busy").limit(BUSY_KEYS).select("_busy"))


def _context(events: DataFrame, fields: Sequence[str], time_ms: str, seq: str,
             count: int) -> DataFrame:
    """For every bucket (``_key``, ``_b``) the ``count`` events before it."""
    last_first = Window.partitionBy("_key", "_b").orderBy(F.desc(time_ms), F.desc(seq))
    tails = (events.withColumn("_rn", F.row_number().over(last_first))
             .where(F.col("_rn") <= count)
             .groupBy("_key", "_b")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col(time_ms).alias("t"), F.col(seq).alias("s"),
                 F.struct(*fields).alias("ev")))).alias("_tail")))
    by_bucket = Window.partitionBy("_key").orderBy("_b")
    earlier = [F.coalesce(F.lag("_tail", i).over(by_bucket), F.array().cast(
        tails.schema["_tail"].dataType)) for i in range(count, 0, -1)]
    joined = F.concat(*earlier)
    return (tails.select("_key", "_b", F.slice(
        joined, F.greatest(F.size(joined) - (count - 1), F.lit(1)), count).alias("_ctx"))
        .select("_key", "_b", F.explode("_ctx").alias("_c"))
        .select("_key", "_b", "_c.ev.*"))


def consecutive_matches(events: DataFrame, key: str, time_ms: str, seq: str,
                        steps: Sequence[Column], carry: Sequence[str],
                        bucket_ms: int = DEFAULT_BUCKET_MS,
                        names: Sequence[str] | None = None,
                        busy_events: int = BUSY_EVENTS,
                        within_ms: int | None = None) -> DataFrame:
    """One row per match: ``key`` and one struct column per step (named by
    ``names``, default e1..ek) holding ``time_ms``, ``seq`` and ``carry``.

    ``events`` must hold one row per event (deduplicate copies first) and no
    null ``key``.  Only keys with more than ``busy_events`` events are cut
    into buckets of ``bucket_ms``.

    With ``within_ms``, every match whose last event is less than this after
    its first is found; longer ones may be left out.
    """
    k = len(steps)
    names = list(names) if names else [f"e{i + 1}" for i in range(k)]
    keep = [time_ms, seq, *[c for c in carry if c not in (time_ms, seq)]]
    flags = [f"_s{i}" for i in range(k)]
    columns = [F.col(key).alias("_key"), *keep, *[s.alias(f) for s, f in zip(steps, flags)]]
    bucket = F.floor(F.col(time_ms) / F.lit(bucket_ms))
    if k == 1:
        rows, in_own_bucket = events.select(*columns), F.lit(True)
    elif within_ms is None:
        busy = F.broadcast(_busy_keys(events, key, busy_events))
        is_busy = F.col(key) == F.col("_busy")
        cut = events.join(busy, is_busy, "left_semi").select(*columns, bucket.alias("_b"))
        context = _context(cut, [*keep, *flags], time_ms, seq, k - 1)
        rows = events.join(busy, is_busy, "left").select(
            *columns, F.when(F.col("_busy").isNotNull(), bucket).alias("_b")).unionByName(context)
        in_own_bucket = F.col("_b").isNull() | (F.col("_b") == bucket)
    else:
        # wide enough that about a sixth of the events go to a second bucket
        width = max(bucket_ms, 6 * within_ms)
        first, last = (F.floor((F.col(time_ms) + ms) / F.lit(width)) for ms in (0, within_ms - 1))
        rows = events.select(*columns, F.explode(F.sequence(first, last)).alias("_b"))
        in_own_bucket = F.col("_b") == first
    order = Window.partitionBy("_key", "_b").orderBy(time_ms, seq)
    earlier = {f"_{i}_{c}": F.lag(c, k - 1 - i).over(order)
               for i in range(k - 1) for c in [*keep, flags[i]]}
    found = rows.withColumns(earlier).where(in_own_bucket & F.col(flags[-1]))
    for i in range(k - 1):
        found = found.where(f"_{i}_{flags[i]}")
    event = lambda i: F.struct(*[
        (F.col(c) if i == k - 1 else F.col(f"_{i}_{c}")).alias(c) for c in keep])
    return found.select(F.col("_key").alias(key), *[event(i).alias(n) for i, n in enumerate(names)])
