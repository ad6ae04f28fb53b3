"""Near-duplicate texts by SimHash, compared exactly in tiles.

A text's fingerprint has 64 bits; two texts are linked when their
fingerprints differ in at most ``radius`` bits.  Equal fingerprints are
grouped first.  The rest go into tiles by how many bits are set in each
quarter: two fingerprints differ in at least as many bits as those counts do,
so tiles whose counts are further apart than the radius never meet, and all
others are compared bit by bit.  No pair within the radius is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, merge_links
from eventide.llm.tables import broadcast_if_small, set_apart, spare_names, stored

#: Words taken from a text at a time, so that memory doesn't follow its length.
WORDS_AT_ONCE = 200_000
#: Fingerprints in a tile at most, or a few more.
TILE_ROWS = 4096
#: Rows of a tile that are compared with all of another at a time.
STRIP_ROWS = 256

_QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text, as an unsigned number.

    A-Z become lower case, words end at ASCII white space, and each run of
    ``shingle`` words counts as often as it occurs.  A text with fewer words
    is one shingle; a text without words, or null, gives zero.
    """
    rest, carry = (text or "").encode("utf-8", "replace").lower(), []
    bits, total = np.zeros(64, dtype=np.int64), 0
    while rest or carry:
        words = rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        words = carry + words
        if len(words) >= shingle:
            parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            carry = words[len(words) - shingle + 1:]
        elif not rest and words and not total:
            parts, carry = [b" ".join(words)], []
        else:
            parts, carry = [], words
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), dtype="<u8")
        total += len(hashes)
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
        if not rest:
            break
    set_bits = np.packbits(2 * bits > total, bitorder="little")
    return int(set_bits.view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint as a signed 64-bit column ``name``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        # one text at a time is a Python object
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), dtype=np.uint64,
                            count=len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def _tiles(prints: DataFrame, tile_rows: int) -> DataFrame:
    """(cell, chunk, prints) of distinct fingerprints; a cell is the number of
    bits set in each quarter, and holds as many chunks as its size needs."""
    cell = F.array(*[F.bit_count(F.col("fingerprint").bitwiseAND(
        F.lit(q if q < 1 << 63 else q - (1 << 64)))).cast("int") for q in _QUARTERS])
    prints = prints.select("fingerprint", cell.alias("cell"))
    # at most 17 ** 4 rows, whatever the input
    sizes = prints.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("chunks"))
    return prints.join(F.broadcast(sizes), "cell") \
        .withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))) \
        .groupBy("cell", "chunk").agg(F.collect_list("fingerprint").alias("prints"))


def _close_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Each pair of tiles once whose counts differ by ``radius`` at most."""
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=4)
             if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    step = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))
    near = tiles.select("cell", "chunk", F.col("prints").alias("left"), step.alias("step")) \
        .select(F.zip_with("cell", "step", lambda c, s: c + s).alias("other"),
                "left", F.when(F.expr("step = array(0, 0, 0, 0)"), F.col("chunk"))
                .otherwise(-1).alias("from"))
    return near.join(tiles.select(F.col("cell").alias("other"), "chunk",
                                  F.col("prints").alias("right")), "other") \
        .where("chunk >= from").select("left", "right")


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return (values[i:j].view(np.uint64) for i, j in zip(ends, ends[1:]))


def _compare(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[tuple[np.ndarray, np.ndarray]] = []
            for left, right in zip(_lists(batch.column(0)), _lists(batch.column(1))):
                both, root = np.concatenate([left, right]), np.arange(len(left) + len(right))
                for top in range(0, len(left), STRIP_ROWS):
                    apart = np.bitwise_count(left[top:top + STRIP_ROWS, None] ^ right[None, :])
                    i, j = np.nonzero(apart <= radius)
                    root = merge_links(root, i + top, j + len(left))
                moved = np.flatnonzero(both != both[root])
                if len(moved):
                    ends.append((both[moved], both[root[moved]]))
            if ends:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*ends))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return links


def _grouped(docs: DataFrame, shingle: int, radius: int, id_column: str, text: str,
             tile_rows: int = TILE_ROWS) -> DataFrame:
    """The columns of ``near_duplicates``, and ``lead``: one fingerprint of each group."""
    rows = stored(with_fingerprint(
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), shingle)
        .select("id", "fingerprint"), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    tiles = stored(_tiles(prints.select("fingerprint"), tile_rows), "tiles")
    groups = connected_components(
        _close_tiles(tiles, radius).mapInArrow(_compare(radius), "a long, b long"))
    classes = prints.join(groups, prints.fingerprint == groups.node, "left") \
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("lead"))
    least = classes.groupBy("lead").agg(F.min("least").alias("component_id"))
    classes = stored(classes.join(least, "lead").select("fingerprint", "component_id", "lead"),
                     "classes")
    return rows.join(classes, "fingerprint") \
        .select(F.col("id").alias(id_column), "fingerprint", "component_id", "lead")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    id_column: str = "doc_id", text: str = "text",
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``radius`` differing bits, the row's own included.  Texts without
    words, and null ones, have the fingerprint zero and are linked like any
    other.  Repeated rows are all returned; rows with a null id take part,
    and a group of them alone has a null component.  Other columns of
    ``docs`` are not read.
    """
    return _grouped(docs, shingle, radius, id_column, text, tile_rows).drop("lead")


def _marked(docs: DataFrame, shingle: int, radius: int, id_column: str, text: str,
            name: str) -> tuple[DataFrame, DataFrame, bool]:
    """(named, nameless, repeated): the rows with an id and those without, with a
    column ``name`` that is true where another row stands for theirs, and
    whether rows that stand for others share an id.  Nameless rows also keep
    their fingerprint, as the last column."""
    head, own = spare_names(docs, "head", "own")
    groups = _grouped(docs, shingle, radius, id_column, text)
    ids = stored(groups.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias(head))
                 .agg(F.sum((F.col(id_column) == F.col("component_id")).cast("int")).alias("leads")),
                 "ids")
    # most texts stay: look for the ones that go, and leave the others where they are
    gone = ids.where("leads = 0").select(head)
    near, others = set_apart(docs.where(F.col(id_column).isNotNull()), [id_column], gone)
    near = near.join(broadcast_if_small(gone), near[id_column] == F.col(head), "left")
    named = others.withColumn(name, F.lit(False)).union(
        near.select(*docs.columns, F.col(head).isNotNull().alias(name)))
    # a group's lead is the fingerprint of at least one of its rows
    leads = stored(groups.where("component_id is null").select(F.col("lead").alias(head))
                   .distinct(), "leads")
    nameless = with_fingerprint(docs.where(F.col(id_column).isNull()), shingle, text, own) \
        .join(broadcast_if_small(leads), F.col(own) == F.col(head), "left") \
        .select(*docs.columns, F.col(head).isNull().alias(name), own)
    return named, nameless, ids.where("leads > 1").limit(1).count() > 0


def with_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id",
                text: str = "text", name: str = "is_copy") -> DataFrame:
    """``docs`` with a column ``name`` that is true where a near-duplicate with a
    smaller id stands for the row.  Equal rows are marked alike."""
    named, nameless, _ = _marked(docs, shingle, radius, id_column, text, name)
    return named.union(nameless.drop(nameless.columns[-1]))


def representatives(docs: DataFrame, shingle: int = 3, radius: int = 3,
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the
    smallest id.  Where rows share that id, one of each text stays.  Of a
    group without any id, one row stays."""
    copy, = spare_names(docs, "copy")
    named, nameless, repeated = _marked(docs, shingle, radius, id_column, text, copy)
    kept = named.where(~F.col(copy)).drop(copy)
    if repeated:
        kept = kept.dropDuplicates([id_column, text])
    return kept.union(nameless.where(~F.col(copy)).dropDuplicates(nameless.columns[-1:])
                      .select(docs.columns))
