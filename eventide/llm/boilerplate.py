"""Lines that many sites share, such as notices and menus, removed by their spread.

How many different sites a line stands on is estimated with one HyperLogLog
sketch per line, merged on the way to the aggregate.  Estimates near the
threshold are replaced by exact counts, so the sketch's error decides nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import bind, broadcast_if_small, set_apart, spare_names, stored

#: Sketches have 2 ** SKETCH_BITS registers: a standard error of 6.5 %.
SKETCH_BITS = 8
#: Estimates within this factor of the threshold are counted exactly.
NEAR = 2


def _lines(docs: DataFrame, id_column: str, text: str, site: str) -> DataFrame:
    """One row per line with more than white space, with its place in the text."""
    # the text itself must not be carried along with each of its lines
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"),
                       F.xxhash64(site).alias("site"), F.split(text, "\n").alias("lines")) \
        .select("id", "digest", "site", F.posexplode("lines").alias("place", "line")) \
        .where("line rlike '[^\\\\s]'") \
        .select("id", "digest", "site", "place", F.xxhash64("line").alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_id, first_place) of lines on ``min_sites`` sites or more;
    first is where the line stands in the document with the smallest id."""
    spread = stored(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("id", "place")).alias("first"))
        .where(F.col("sites") * NEAR >= min_sites), "spread")
    near = spread.where(F.col("sites") <= min_sites * NEAR)
    exact = lines.join(broadcast_if_small(near.select("line")), "line", "left_semi") \
        .select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("exact"))
    return spread.join(exact, "line", "left") \
        .where(F.coalesce("exact", "sites") >= min_sites) \
        .select("line", F.col("first.id").alias("first_id"),
                F.col("first.place").alias("first_place"))


def without_boilerplate(docs: DataFrame, min_sites: int = 3, id_column: str = "doc_id",
                        text: str = "text", site: str = "source",
                        counts: Sequence[str] = ("n_lines", "n_shared", "n_removed")) -> DataFrame:
    """``docs`` with widespread lines removed from ``text`` and three columns
    added: ``n_lines`` (with more than white space), ``n_shared`` (of these, on
    ``min_sites`` sites or more) and ``n_removed``.  ``counts`` gives them other
    names; columns that ``docs`` has under these names are replaced.

    A widespread line stays once: at its first place in the document with the
    smallest id.  Lines match when all their characters do.  Rows without a
    site count as one site of their own; null and empty texts stay as they
    are; repeated rows are all returned and treated alike.
    """
    lines = stored(_lines(docs, id_column, text, site), "lines")
    shared = stored(widespread_lines(lines, min_sites), "shared")
    own_id, digest, spread, drop = spare_names(docs, "id", "digest", "spread", "drop")
    drops = stored(
        lines.join(broadcast_if_small(shared), "line")
        .select("id", "digest", "place", (F.col("id").eqNullSafe(F.col("first_id"))
                & (F.col("place") == F.col("first_place"))).alias("stays"))
        .groupBy(F.col("id").alias(own_id), F.col("digest").alias(digest)).agg(
            F.collect_set("place").alias(spread),
            F.collect_set(F.when(~F.col("stays"), F.col("place"))).alias(drop)), "drops")
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(drop))
    count = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"(?m)[^\n]*[^\s][^\n]*"))
    near_id, near_digest = spare_names(docs, "near_id", "near_digest")
    keyed = docs.withColumns({near_id: F.col(id_column), near_digest: F.xxhash64(text)})
    # only texts with a shared line are shuffled
    near, others = set_apart(keyed, [near_id, near_digest], drops.select(own_id, digest))
    near = near.join(drops, F.col(near_id).eqNullSafe(F.col(own_id))
                     & (F.col(near_digest) == F.col(digest)), "left")
    others = others.select("*", *[F.lit(None).cast(drops.schema[c].dataType).alias(c)
                                  for c in drops.columns])
    return near.unionByName(others) \
        .withColumns({
            counts[0]: count.cast("long"),
            counts[1]: F.coalesce(F.size(spread), F.lit(0)).cast("long"),
            counts[2]: F.coalesce(F.size(drop), F.lit(0)).cast("long"),
            text: F.when(F.size(drop) > 0, F.array_join(
                bind(parts, lambda p: F.transform(kept, lambda i: F.get(p, i))), "\n"))
            .otherwise(F.col(text))}) \
        .drop(own_id, digest, spread, drop, near_id, near_digest)
