"""Groups of members that are connected, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_dir


def connected_groups(members: DataFrame, member: str, place: str) -> DataFrame:
    """(member, group): members who share a place are connected, and a group holds
    all who can be reached from one another; ``group`` is its first member.

    ``members`` has one row per member and place, in any order and with any
    repeats; rows without a member or a place are left out.  Each turn gives every
    member the first group found at any of its places, and then the group of the
    member which that group is named after, so that names travel ever longer ways.
    Groups are written to the shared folder after each turn.
    """
    spark, base = members.sparkSession, work_dir(members.sparkSession, "connected_groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    links = stored(members.select(F.col(member).alias("member"), F.col(place).alias("place"))
                   .where("member is not null and place is not null").distinct(), "links")
    groups = links.select("member", F.col("member").alias("group")).distinct()
    # a place that only one member uses connects nobody
    shared = stored(links.join(links.groupBy("place").agg(F.count("*").alias("n"))
                               .where("n > 1"), "place", "left_semi"), "shared")
    turn, changed = 0, True
    while changed:
        first = shared.join(groups, "member").groupBy("place").agg(F.min("group").alias("first"))
        best = shared.join(first, "place").groupBy("member").agg(F.min("first").alias("first"))
        near = groups.join(best, "member", "left") \
            .select("member", F.col("group").alias("old"),
                    F.least("group", "first").alias("near"))
        named = near.select(F.col("member").alias("near"), F.col("near").alias("far"))
        groups = stored(near.join(named, "near").select(
            "member", F.least("near", "far").alias("group"),
            (F.least("near", "far") != F.col("old")).alias("changed")), f"turn-{turn}")
        changed = bool(groups.where("changed").limit(1).count())
        groups, turn = groups.drop("changed"), turn + 1
    return groups.withColumnsRenamed({"member": member})
