"""Mixing sources to target weights, in whole copies of documents.

A source whose target is 1.3 times its size needs each of its documents 1.3
times: once for certain and once more with a chance of 0.3.  Pivotal rounding
makes these chances whole.  It pairs documents of a source and moves words from
one chance to the other until one of them is 0 or 1, up or down at random so
that no document is favoured.  The words that the source gives stay the same at
each step; only one document per source is left to chance alone.

Tasks round the documents of one bucket and leave one open document each.
These meet in wider buckets, level by level, until one is left per source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_small, stored

#: Documents in a bucket, and open documents that meet at each further level.
BUCKET = 20_000
_ROUNDED = "id_text string, source string, size long, n_rows long, bucket long, whole long, " \
           "chance double, source_size long, target double"


def source_targets(sizes: DataFrame, weight: Column, share: float, limit: float) -> DataFrame:
    """``sizes`` (source, source_size, ...) with ``target``: how many words to
    take of each source.

    The targets share ``share`` times all words by ``weight``.  None is above
    ``limit`` times its source's size; what such sources leave over is shared
    among the others in the same way.
    """
    sizes = stored(sizes.withColumn("weight", weight.cast("double")), "source-weights")
    top = F.col("source_size") * F.lit(float(limit))
    open_words = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight = 0.0
    while True:  # sources reach their limit in the order of limit per weight
        full = top <= F.col("weight") * F.lit(per_weight)
        # sums of whole and decimal numbers, which come out alike in any order
        taken, weights = sizes.agg(
            F.sum(F.when(full, F.col("source_size"))),
            F.sum(F.when(~full, F.col("weight").cast("decimal(28,9)")))).first()
        level = (open_words - (taken or 0) * limit) / float(weights) if weights else per_weight
        if level <= per_weight:
            break
        per_weight = level
    return sizes.withColumn("target", F.least(top, F.col("weight") * F.lit(per_weight))) \
        .drop("weight")


def _whole(chance: float) -> float:
    """``chance`` without what floating point left of a transfer."""
    return float(round(chance)) if min(chance, 1 - chance) < 1e-9 else chance


def round_chances(size: np.ndarray, chance: np.ndarray,
                  draw: Callable[[], float]) -> tuple[np.ndarray, int]:
    """Chances as 0 or 1, but for one; with its position, or -1 if none is open.

    The sum of ``size * chance`` stays the same, and so does the mean of each
    chance over all draws.  Documents go by size, the largest first.  Each one is
    paired with those after it until they have taken or given all words that it
    needs, so that the one left open is a small one wherever there are any.
    """
    order = np.argsort(-size, kind="stable")
    words, p = size[order].tolist(), chance[order].tolist()
    for a in range(len(p)):
        if not 0 < p[a] < 1:
            continue
        rises, up, down = draw() < p[a], words[a] * (1 - p[a]), words[a] * p[a]
        missing, b = 1.0, a + 1
        while missing > 0 and b < len(p):
            if 0 < p[b] < 1:  # b can bear its part of either outcome
                part = min(missing, words[b] * p[b] / up, words[b] * (1 - p[b]) / down)
                p[b] = _whole(p[b] + part * (-up if rises else down) / words[b])
                missing -= part
            b += 1
        p[a] = _whole(p[a] + (1 - missing) * (up if rises else -down) / words[a])
    left = [i for i in range(len(p)) if 0 < p[i] < 1]
    while len(left) > 1:  # too few words to settle the last ones: pair by pair
        a, b = left[-2:]
        up = min(words[a] * (1 - p[a]), words[b] * p[b])
        down = min(words[a] * p[a], words[b] * (1 - p[b]))
        moved = up if draw() * (up + down) < down else -down
        p[a], p[b] = _whole(p[a] + moved / words[a]), _whole(p[b] - moved / words[b])
        left = [i for i in left if 0 < p[i] < 1]
    rounded = np.empty(len(p))
    rounded[order] = p
    return rounded, int(order[left[0]]) if left else -1


def _round_bucket(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def round_rows(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id_text"], ignore_index=True)
        key = pd.util.hash_pandas_object(rows[["source", "bucket"]].iloc[:1], index=False)
        rng = np.random.default_rng([seed, int(key.iloc[0])])
        chance, left = round_chances(rows["size"].to_numpy(float), rows["chance"].to_numpy(),
                                     rng.random)
        if last and left >= 0:
            chance[left] = float(rng.random() < chance[left])
        return rows.assign(chance=chance)
    return round_rows


def copies(docs: DataFrame, size: Column, weight: Column, share: float = 1.0,
           limit: float = 2.0, id_column: str = "doc_id", source: str = "source",
           seed: int = 0) -> DataFrame:
    """How often to take each document: (``id_column``, size, source_size,
    target, copies), one row per row of ``docs``.

    ``size`` counts a document's words and ``weight`` weighs its source; it may
    use ``place``, the source's number in code-point order from 1, null last.
    See ``source_targets`` for ``share`` and ``limit``.  No document is taken
    more than ``limit`` times, rounded up.  The same table, however stored, and
    the same ``seed`` give the same copies.  Rows that agree in id, source and
    size are dealt together and share their copies as evenly as whole numbers
    allow.  Null and empty texts have size 0 and are never taken; a null source
    is a source; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column), F.col(source).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size")) \
        .groupBy(id_column, "source", "size").agg(F.count("*").alias("n_rows"))
    rows = stored(rows, "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
                                       F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    targets = stored(source_targets(sizes.withColumn("place", place), weight, share, limit),
                     "targets")
    target = broadcast_if_small(targets.withColumnRenamed("source", "_source"))
    wanted = F.when(F.col("source_size") > 0, F.col("n_rows") * F.col("target")
                    / F.col("source_size")).otherwise(F.lit(0.0))
    level = rows.join(target, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(F.lit(0.0))) \
        .select(F.col(id_column).cast("string").alias("id_text"), "source", "size", "n_rows",
                F.pmod(F.xxhash64(id_column), F.ceil(F.col("n_docs") / BUCKET)).alias("bucket"),
                F.floor("wanted").alias("whole"),
                (F.col("wanted") - F.floor("wanted")).alias("chance"), "source_size", "target")
    buckets = (targets.agg(F.max("n_docs")).first()[0] or 0) // BUCKET + 1
    done, turn = [], 0
    while True:
        last = buckets == 1
        rounded = stored(level.groupBy("source", "bucket").applyInPandas(
            _round_bucket(seed + turn, last), _ROUNDED), f"rounded-{turn}")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rounded.where(~is_open))
        if last:
            break
        level = rounded.where(is_open).withColumn("bucket", F.floor(F.col("bucket") / BUCKET))
        buckets, turn = (buckets - 1) // BUCKET + 1, turn + 1
    everything = done[0]
    for more in done[1:]:
        everything = everything.unionByName(more)
    total = F.col("whole") + F.col("chance").cast("long")
    return everything.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows")))) \
        .select(F.col("id_text").cast(docs.schema[id_column].dataType).alias(id_column),
                "size", "source_size", "target",
                (F.floor(total / F.col("n_rows")) + (F.col("row") <= total % F.col("n_rows"))
                 .cast("long")).alias("copies"))


def mixed(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with each document as often as ``plan`` (from ``copies``) says.

    Rows that share an id all get the same number: the mean of theirs, rounded.
    """
    times = plan.groupBy(F.col(id_column).alias("_mixed_id")) \
        .agg(F.round(F.avg("copies")).cast("int").alias("_copies"))
    return docs.join(times, docs[id_column].eqNullSafe(F.col("_mixed_id"))) \
        .where("_copies > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))) \
        .drop("_mixed_id", "_copies", "_copy")
