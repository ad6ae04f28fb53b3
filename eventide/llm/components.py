"""Connected components of a link table, and the local merging that keeps it small.

Tasks that compare two tiles may find millions of links between thousands of
near-copies.  ``merge_links`` reduces them inside the task to one link per
row, and ``connected_components`` joins those across all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups in ``root`` (each element's smallest index) by links a-b."""
    while True:
        ra, rb = root[a], root[b]
        live = ra != rb
        if not live.any():
            return root
        a, b, ra, rb = a[live], b[live], ra[live], rb[live]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root = above


def _pairs(df: DataFrame, a, b) -> DataFrame:
    return df.select(a.alias("a"), b.alias("b")).where("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")) \
        .select("a", F.least("a", "low").alias("low"))
    return _pairs(both.join(least, "a").where("b > a"), F.col("b"), F.col("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    return _pairs(down.join(least, "a").select("b", "low").union(least.select("a", "low")),
                  F.col("b"), F.col("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; its two columns hold numbers.

    ``component`` is the smallest node that can be reached.  Alternates two
    star contractions, each an aggregate and a join, until every node points
    at its smallest; the number of turns grows with the logarithm of the
    longest chain.  Links with a null end and self-links are left out.
    """
    a, b = links.columns
    links = stored(_pairs(links, F.col(a), F.col(b)), "links")
    mark = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        last, mark = mark, links.agg(
            F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == last or not mark[0]:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(roots.select("node", F.col("node").alias("component")))
