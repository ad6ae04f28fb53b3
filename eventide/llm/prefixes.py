"""A prefix tree of conversations: which openings they share, and what that saves.

A node is a distinct sequence of first turns.  A digest of the sequence stands
for it, and the turns of a conversation get theirs from a running exclusive-or
of turn digests, which long conversations work out in parts.  Tasks then take
blocks of conversations.  Each gives the distinct digests of its block slots of
a minimal perfect hash, scatters the counts into flat arrays and adds them up
along the slots of the parents, from the deepest turns to the first.  These
sums of parts add up to those of the whole tree, so no task needs a whole
subtree, however many conversations start in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.blocks import whole_groups
from eventide.llm.tables import broadcast_if_small, stored, word_count

#: Turns of one conversation that a task handles together.
BAND = 4096
#: Turns that a task holds at a time.
TURNS = 1 << 19
#: Ids joined to one text before they are hashed.
IDS = 10_000
#: Nodes with this many conversations or more send their id to all tasks.
POPULAR = 10_000


def numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns with their place in the conversation, from 0.

    Turns follow ``turn``, null first; equal ones follow role and text.  A null
    role or text is empty.  Turns of no conversation (null ``conv_id``) are left
    out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BAND).cast("long"), F.lit(-2 ** 63)).alias("band"))
    order = Window.partitionBy("conv_id", "band").orderBy(F.asc_nulls_first("turn"), "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "band").agg(F.count("*").alias("turns")) \
        .select("conv_id", "band", F.coalesce(F.sum("turns").over(earlier), F.lit(0))
                .alias("before"))
    return rows.withColumn("place", F.row_number().over(order) - 1).join(
        before, ["conv_id", "band"]) \
        .select("conv_id", (F.col("place") + F.col("before")).alias("place"), "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, band, d1, d2, p1, p2, n_words, ends): the nodes that each
    conversation passes, from the root (depth 0), with the digests of node and
    parent; ``ends`` marks the last."""
    places = numbered(turns).select(
        "conv_id", (F.col("place") + 1).alias("depth"),
        F.floor((F.col("place") + 1) / BAND).alias("band"),
        F.xxhash64(F.lit(1), "place", "role", "text").alias("g1"),
        F.xxhash64(F.lit(2), "place", "text", "role").alias("g2"),
        word_count(F.col("text")).alias("n_words"))
    places = stored(places, "turns")
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    parts = places.groupBy("conv_id", "band").agg(
        F.bit_xor("g1").alias("x1"), F.bit_xor("g2").alias("x2"), F.count("*").alias("turns")) \
        .select("conv_id", "band", F.coalesce(F.bit_xor("x1").over(earlier), F.lit(0)).alias("c1"),
                F.coalesce(F.bit_xor("x2").over(earlier), F.lit(0)).alias("c2"),
                F.sum("turns").over(whole).alias("length"))
    deep = places.withColumns({"d1": F.bit_xor("g1").over(so_far),
                               "d2": F.bit_xor("g2").over(so_far)}) \
        .join(parts, ["conv_id", "band"]) \
        .withColumns({"d1": F.col("d1").bitwiseXOR(F.col("c1")),
                      "d2": F.col("d2").bitwiseXOR(F.col("c2"))}) \
        .select("conv_id", "depth", "band", "d1", "d2", "n_words",
                F.col("d1").bitwiseXOR(F.col("g1")).alias("p1"),
                F.col("d2").bitwiseXOR(F.col("g2")).alias("p2"),
                (F.col("depth") == F.col("length")).alias("ends"))
    started = places.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        started = started.unionByName(
            conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("ends")))
    zero = F.lit(0).cast("long")
    roots = started.groupBy("conv_id").agg(F.min("ends").alias("ends")).select(
        "conv_id", zero.alias("depth"), zero.alias("band"), zero.alias("d1"), zero.alias("d2"),
        F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"),
        zero.alias("n_words"), "ends")
    return stored(deep.unionByName(roots), "paths")


_ODD = np.uint64(0x9E3779B97F4A7C15)


def perfect_slots(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each digest (given in two halves), and how many there are.

    Equal digests share a slot, different ones never do, and no slot stays
    free.  All digests go to places of a table by a hash; each place is then
    checked to hold one digest only.  Those of the other places go on to a new
    table with another hash.
    """
    a, b = first.astype(np.uint64), second.astype(np.uint64)
    slot, rest = np.empty(len(a), np.int64), np.arange(len(a))
    used, turn = 0, np.uint64(1)
    while rest.size:
        size = 2 * rest.size
        mixed = a[rest] * _ODD + b[rest] * turn  # differs in some turn for different digests
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
        place = (mixed >> np.uint64(20)).astype(np.int64) % size
        holder = np.empty(size, np.int64)
        holder[place] = rest
        held = holder[place]
        differs = (a[held] != a[rest]) | (b[held] != b[rest])
        clash = np.zeros(size, bool)
        clash[place[differs]] = True
        single = ~clash[place]
        taken = np.zeros(size, bool)
        taken[place[single]] = True
        slot[rest[single]] = used + np.cumsum(taken)[place[single]] - 1
        used += int(taken.sum())
        rest, turn = rest[~single], turn + np.uint64(1)
    return slot, used


_SUMS = ["d1", "d2", "n_leaves", "saved_tokens"]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees that the conversations of each block form."""
    for table in whole_groups(batches, ["conv_id", "band"], TURNS):
        rows = {name: table[name].to_numpy() for name in table.column_names}
        slot, n = perfect_slots(rows["d1"], rows["d2"])
        parent, depth, sample = np.full(n, -1), np.empty(n, np.int64), np.empty(n, np.int64)
        follows = (rows["conv_id"][1:] == rows["conv_id"][:-1]) \
            & (rows["band"][1:] == rows["band"][:-1])
        parent[slot[1:][follows]] = slot[:-1][follows]
        depth[slot], sample[slot] = rows["depth"], np.arange(len(slot))
        sums = []
        for name in _SUMS[2:]:
            total = np.zeros(n, np.int64)
            np.add.at(total, slot, rows[name])
            sums.append(total)
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            level = level[parent[level] >= 0]
            for total in sums:
                np.add.at(total, parent[level], total[level])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (rows["d1"][sample], rows["d2"][sample], *sums)], names=_SUMS)


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """(d1, d2, n_leaves, saved_tokens) of each node's subtree.

    What a node adds stands at the row of its smallest conversation, which
    passes all nodes above it too.
    """
    own = nodes.select("conv_id", "depth", (F.col("n_convs") == F.col("n_ends")).cast("long")
                       .alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_words"))
                       .alias("saved_tokens"))
    rows = paths.select("conv_id", "band", "depth", "d1", "d2").join(
        own, ["conv_id", "depth"], "left").fillna(0, _SUMS[2:])
    later = Window.partitionBy("conv_id").orderBy(F.desc("band")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    band = F.floor(F.col("depth") / BAND)
    after = own.withColumn("band", band).unionByName(  # parts without own nodes need their sum too
        paths.where(F.col("depth") % BAND == 0).select(
            "conv_id", "depth", F.lit(0).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"), "band")) \
        .groupBy("conv_id", "band").agg(*[F.sum(c).alias(c) for c in _SUMS[2:]]) \
        .select("conv_id", (F.col("band") * BAND + BAND - 1).alias("depth"),
                *[F.sum(c).over(later).alias(f"later_{c}") for c in _SUMS[2:]]) \
        .where("later_n_leaves > 0 or later_saved_tokens > 0")
    rows = rows.join(after, ["conv_id", "depth"], "left").select(
        "conv_id", "band", "depth", "d1", "d2",
        *[(F.col(c) + F.coalesce(f"later_{c}", F.lit(0))).alias(c) for c in _SUMS[2:]])
    return rows.repartition("conv_id", "band").sortWithinPartitions("conv_id", "band", "depth") \
        .mapInArrow(_add_up, "d1 long, d2 long, n_leaves long, saved_tokens long")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order as joined texts."""
    node, digest = None, None
    for batch in batches:
        out = []
        for d1, d2, ids in zip(*(batch[c].to_pylist() for c in ("d1", "d2", "ids"))):
            if (d1, d2) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                out.append((*node, digest.hexdigest()))
            node, digest = (d1, d2), hashlib.sha256(ids.encode())
        yield _digest_rows(out)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
         pa.array(columns[2], pa.string())], ["d1", "d2", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """(d1, d2, ends_sha256) of the nodes where conversations end."""
    return paths.where("ends").groupBy("d1", "d2", F.floor(F.col("conv_id") / IDS).alias("part")) \
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")) \
        .repartition("d1", "d2").sortWithinPartitions("d1", "d2", "part") \
        .mapInArrow(_hash_ids, "d1 long, d2 long, ends_sha256 string")


def _parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` below the root with ``parent_conv_id``."""
    inner = nodes.where("n_ends < n_convs").select(
        F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"),
        "n_convs")
    below, key = nodes.where("depth > 0"), ["p1", "p2"]
    popular = broadcast_if_small(inner.where(F.col("n_convs") >= POPULAR).drop("n_convs"))
    others = inner.where(F.col("n_convs") < POPULAR).drop("n_convs")
    return below.join(popular, key).unionByName(
        below.join(popular, key, "left_anti").join(others, key))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id,
    turn, role, text).

    A node is known by its smallest conversation ``conv_id`` and its ``depth``
    in turns; ``parent_conv_id`` is its parent's.  ``n_convs`` conversations
    start with it, ``n_children`` nodes continue it, and its subtree has
    ``n_leaves`` ends.  ``saved_tokens`` are the words of the subtree's turns
    that need not be computed again for further conversations.
    ``ends_sha256`` hashes the ids of the conversations that are no longer than
    the node, in order and joined by commas.

    ``conversations`` (conv_id) may name more, without turns; they end at the
    root, which has depth 0.  See ``numbered`` for nulls and ties; repeated rows
    are repeated turns.  No conversations give no rows.
    """
    paths = _paths(turns, conversations)
    node = ["d1", "d2"]
    nodes = stored(paths.groupBy(*node).agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "p1", "p2", "n_words")],
        F.count("*").alias("n_convs"), F.sum(F.col("ends").cast("long")).alias("n_ends")), "nodes")
    none = F.lit(0).cast("long")
    sums = _subtree_sums(paths, nodes).withColumn("n_children", none).unionByName(
        nodes.where("depth > 0").select(F.col("p1").alias("d1"), F.col("p2").alias("d2"),
                                        none.alias("n_leaves"), none.alias("saved_tokens"),
                                        F.lit(1).cast("long").alias("n_children"))) \
        .groupBy(*node).agg(*[F.sum(c).alias(c)
                              for c in ("n_children", "n_leaves", "saved_tokens")])
    rooted = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return rooted.unionByName(_parents(nodes)).join(sums, node).join(_ends(paths), node, "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
                .alias("ends_sha256"))
