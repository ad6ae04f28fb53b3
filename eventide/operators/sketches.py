"""Approximate aggregates with mergeable sketches.

Distinct counts use Spark's HLL sketches (exact while a sketch is small,
a few tenths of a percent of error beyond), quantiles use Spark's
percentile_approx (a greedy quantile summary with rank error
1 / accuracy).  Both aggregate map-side and merge partial sketches in the
shuffle, so a hot group never needs its raw values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def distinct_estimate(value: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-null values; 0 when there are none.

    Sketches leave out empty text, so every value gets a character in front."""
    marked = F.concat(F.lit("="), value.cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)), F.lit(0)) \
        .cast("long")


def quantiles(value: Column, fractions: Sequence[float],
              accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of values of the group at the given fractions (each occurs in the group)."""
    return F.percentile_approx(value, list(fractions), accuracy)


def top_counts(df: DataFrame, key: str, n: int, out_col: str = "count") -> DataFrame:
    """The ``n`` most frequent non-null keys with their counts.

    Counts are combined map-side, so the shuffle carries one row per key and
    input partition; the top n is taken per partition before the final merge.
    """
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(out_col))
            .orderBy(F.col(out_col).desc(), F.col(key)).limit(n))
