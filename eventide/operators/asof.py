"""As-of join: for every row, the latest event of its key at or before its time.

Times are cut into buckets, so a busy key is worked on in as many tasks as it has
buckets.  Within a bucket rows and events are put in order together; what a
bucket starts with is the latest event of all buckets before it, which comes from
a table of one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY, _TIME, _BUCKET, _EVENT, _ASKS, _CARRY = \
    "_asof_key", "_asof_time", "_asof_bucket", "_asof_event", "_asof_asks", "_asof_carry"


def with_latest(rows: DataFrame, key: str, time: str, events: DataFrame, event_key: str,
                event_time: str, event_order: str, values: Sequence[str] = (),
                out_col: str = "latest", bucket_width: int = 3_600_000_000) -> DataFrame:
    """``rows`` with ``out_col``: the latest of ``events`` with the same key and a
    time at or before the row's, as a struct of its time, its order and ``values``.

    Times are whole numbers in one unit, and buckets span ``bucket_width`` of it.
    Among events of the same time the one with the greatest ``event_order``
    counts.  Rows without a key, a time or an earlier event get null; every row
    comes out once.  Events without a key or a time play no part.
    """
    found = F.struct(F.col(event_time).alias("time"), F.col(event_order).alias("order"), *values)
    known = events.where(F.col(event_key).isNotNull() & F.col(event_time).isNotNull()) \
        .select(F.col(event_key).alias(_KEY), F.col(event_time).alias(_TIME),
                found.alias(_EVENT), F.lit(False).alias(_ASKS))
    asked = rows.withColumns({_KEY: F.col(key), _TIME: F.col(time), _ASKS: F.lit(True)})
    both = asked.unionByName(known, allowMissingColumns=True) \
        .withColumn(_BUCKET, F.floor(F.col(_TIME) / bucket_width))
    inside = Window.partitionBy(_KEY, _BUCKET).orderBy(_TIME, _ASKS, f"{_EVENT}.order") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(_KEY, _BUCKET).agg(F.max(_EVENT).alias(_EVENT)) \
        .select(_KEY, _BUCKET, F.max(_EVENT).over(before).alias(_CARRY))
    return both.withColumn(_EVENT, F.last(_EVENT, ignorenulls=True).over(inside)) \
        .where(_ASKS).join(carried, [_KEY, _BUCKET], "left") \
        .select(*rows.columns, F.when(F.col(_TIME).isNotNull() & F.col(_KEY).isNotNull(),
                                      F.coalesce(_EVENT, _CARRY)).alias(out_col))
