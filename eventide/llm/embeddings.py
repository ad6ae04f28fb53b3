"""Near-duplicate vectors by cosine, compared in quantised tiles.

Vectors are scaled to unit length and rounded to 8-bit integers.  Each keeps
the length of its rounding error, which bounds how far the product of two
rounded vectors can be from their cosine.  Only pairs whose bound reaches the
threshold are worked out again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, merge_links
from eventide.llm.tables import broadcast_if_small, stored

#: Vectors in a tile at most, or a few more.
TILE_ROWS = 2048
#: Rows of a tile compared with all of another at a time, and pairs worked out at a time.
STRIP_ROWS, PAIRS = 256, 100_000
#: Products of 8-bit integers add up exactly in single precision over this many dimensions.
EXACT_DIMENSIONS = 1024
#: Covers the rounding of the bound itself.
SLACK = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(integers, scale, length of the rounded vector, length of the error) of each row."""
    scale = np.abs(unit).max(axis=1) / 127
    integers = np.rint(unit / scale[:, None])
    rounded = integers * scale[:, None]
    return (integers.astype(np.int8), scale, np.linalg.norm(rounded, axis=1),
            np.linalg.norm(unit - rounded, axis=1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of 8-bit integer rows."""
    total = np.zeros((len(a), len(b)))
    for top in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(top, top + EXACT_DIMENSIONS)
        total += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    return total


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield (i, j) arrays of the rows of ``left`` and ``right`` whose cosine
    in double precision is ``threshold`` or more; both hold finite vectors
    that aren't zero."""
    x, y = left.astype(np.float64), right.astype(np.float64)
    x_size, y_size = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    qx, sx, lx, ex = quantise(x / x_size[:, None])
    qy, sy, _, ey = quantise(y / y_size[:, None])
    for top in range(0, len(x), STRIP_ROWS):
        rows = slice(top, top + STRIP_ROWS)
        most = _products(qx[rows], qy) * sx[rows, None] * sy
        most += lx[rows, None] * ey + ex[rows, None] + SLACK
        i, j = np.nonzero(most >= threshold)
        for first in range(0, len(i), PAIRS):
            a, b = i[first:first + PAIRS] + top, j[first:first + PAIRS]
            cosine = np.einsum("nd,nd->n", x[a], y[b]) / (x_size[a] * y_size[b])
            yield a[cosine >= threshold], b[cosine >= threshold]


def _compare(threshold: float):
    def links(key: tuple[pa.Scalar, ...], tiles: pa.Table) -> pa.Table:
        members = tiles.column("members").combine_chunks()
        ends = np.r_[0, np.cumsum(members.value_lengths().to_numpy())]
        rows = members.flatten()
        ids, copies = (rows.field(n).to_numpy(zero_copy_only=False) for n in ("id", "copies"))
        vectors = rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)
        half = ends[1]
        one_tile = len(ends) == 2
        other = slice(0, None) if one_tile else slice(half, None)
        near, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i, j in similar_pairs(vectors[:half], vectors[other], threshold):
            if one_tile:
                i, j = i[i < j], j[i < j]
            else:
                j = j + half
            near += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            near += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            root = merge_links(root, i, j)
        hit = np.flatnonzero(near)
        return pa.table({"id": ids[hit], "near": near[hit], "root": ids[root[hit]]})
    return links


def _usable(vector: str):
    """Whether a vector has a direction: numbers only, not all of them zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id",
                    vector: str = "embedding", label: str = "label",
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors with the same label are linked when their cosine is
    ``threshold`` or more.  ``n_links`` counts a row's links to other rows,
    ``component_id`` is the smallest id that can be reached over links, its
    own included, and ``kept`` marks the rows that have that id.

    Rows without a label, and vectors that are null, empty or zero or hold
    nulls, NaN or infinities, are linked with nothing.  So are vectors of
    different lengths.  Rows with equal vectors are compared once, as one.  A
    row with a null id has a null component unless it is linked to others.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"),
                          F.col(vector).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & _usable("vector"))
    classes = stored(usable.groupBy("label", "vector").agg(
        F.min("id").alias("least"), F.count("*").alias("copies")), "vectors")
    size = F.size("vector").alias("size")
    blocks = stored(classes.groupBy("label", size).agg(
        F.ceil(F.count("*") / tile_rows).alias("blocks")), "blocks")
    tiles = classes.where("least is not null").withColumn("size", F.size("vector")) \
        .join(broadcast_if_small(blocks), ["label", "size"]) \
        .withColumn("block", F.pmod(F.xxhash64("least"), "blocks")) \
        .groupBy("label", "size", "blocks", "block").agg(F.collect_list(F.struct(
            F.col("least").alias("id"), "copies", "vector")).alias("members"))
    pairs = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("label", "size", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"), "members")
    links = stored(pairs.groupBy("label", "size", "low", "high").applyInArrow(
        _compare(threshold), "id long, near long, root long"), "near")
    groups = connected_components(links.select("id", "root"))
    near = links.groupBy("id").agg(F.sum("near").alias("near"))
    found = stored(
        classes.join(near, F.col("least") == near["id"], "left").drop("id")
        .join(groups, F.col("least") == F.col("node"), "left")
        .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                F.coalesce("component", "least").alias("component")), "found")
    component = F.coalesce("component", "id")
    return rows.join(found, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")),
                     "left") \
        .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component.alias("component_id"),
                F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
