"""Collocations: phrases whose words stand together more often than chance has it.

Every word of a text starts a suffix, cut to the longest phrase and to its
piece of a sentence.  Tasks count equal suffixes of their own texts, send them
on by their leading words, and there a multikey three-way quicksort puts equal
suffixes together: the size of an equal part is the count of the phrase that
its suffixes share, and parts that are too small are given up at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.blocks import whole_groups
from eventide.llm.tables import stored

#: Bytes of text that a task counts at a time.
TEXT_BYTES = 4 << 20
#: Rows that a task hands on at a time.
ROWS = 50_000
#: Suffixes that a task sorts at a time.
SUFFIXES = 1 << 20
#: Words that make up more than this share of all are common.  Suffixes that
#: start with two of them are spread by all their words.
COMMON = 1 / 10_000

# A-Z becomes lower case, marks and line ends cut, tabs are spaces.
_CUT, _SPACE = 10, 32
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t",
                         b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
_COUNTS = "lang string, phrase string, common boolean, n long"


def _words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of ``texts``, with the number of their piece and of their text."""
    data = np.frombuffer((b"\n".join(texts) + b"\n").translate(_BYTES), np.uint8)
    cut = data == _CUT
    inside = ~cut & (data != _SPACE)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])])
    piece = np.searchsorted(np.flatnonzero(cut), starts)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return words.dictionary_encode(), piece, np.searchsorted(text_ends, starts, "right")


def _count_block(langs: pa.Array, texts: list[bytes], longest: int,
                 common: pa.Array) -> Iterator[pa.RecordBatch]:
    words, piece, text = _words(texts)
    code, spelling = words.indices.to_numpy(), words.dictionary
    langs = langs.dictionary_encode()
    columns = {"lang": langs.indices.to_numpy()[text], "w0": code}
    for k in range(1, longest):
        later = np.full(len(code), -1, code.dtype)
        later[:-k] = np.where(piece[k:] == piece[:-k], code[k:], -1)
        columns[f"w{k}"] = later
    suffixes = pa.table(columns)
    if longest > 1:
        suffixes = suffixes.filter(pc.greater_equal(suffixes["w1"], 0))
    counts = suffixes.group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
    if longest > 1:  # like next to like: half the bytes to send
        counts = counts.sort_by([("w0", "ascending"), ("w1", "ascending")])
    place = [pc.if_else(pc.less(counts[f"w{k}"], 0), None, counts[f"w{k}"])
             for k in range(longest)]
    spelled = [spelling.take(p.combine_chunks()) for p in place]
    phrase = pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string()),
                                         null_handling="skip")
    frequent = pc.is_in(spelling, common).to_numpy(zero_copy_only=False)
    both = np.ones(len(counts), bool)
    for k in range(min(longest, 2)):
        both &= frequent[counts[f"w{k}"].to_numpy()]
    block = pa.RecordBatch.from_arrays(
        [langs.dictionary.take(counts["lang"].combine_chunks()), phrase.cast(pa.string()),
         pa.array(both), counts["count_all"].combine_chunks()], ["lang", "phrase", "common", "n"])
    return (block.slice(at, ROWS) for at in range(0, len(block), ROWS))


def _suffix_counts(docs: DataFrame, longest: int, common: list[str]) -> DataFrame:
    """(lang, phrase, common, n): suffixes of up to ``longest`` words (two at
    least, if longer ones are asked for) with their counts in parts of the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = pa.array(common, pa.large_string())
        langs, texts, size = [], [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(),
                                  batch["text"].cast(pa.binary()).to_pylist()):
                langs.append(lang)
                texts.append(text)
                size += len(text)
                if size >= TEXT_BYTES:
                    yield from _count_block(pa.array(langs, pa.string()), texts, longest, listed)
                    langs, texts, size = [], [], 0
        if texts:
            yield from _count_block(pa.array(langs, pa.string()), texts, longest, listed)

    return docs.mapInArrow(count, _COUNTS)


def equal_parts(keys: np.ndarray, weights: np.ndarray, least: int, whole_from: int = 1,
                divided: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of the rows of ``keys``, as far as it pays.

    Each row is a sequence, filled up with -1.  Returns (row, length, weight)
    for every beginning that rows of a joint weight of ``least`` or more share,
    where row is one of them.  Smaller parts are given up.  Where rows are
    ``divided``, others with the same beginning may be elsewhere: beginnings of
    up to ``whole_from`` keys are then returned whatever their weight.

    All parts are cut at the same time: one turn compares each row with the
    middle row of its part and moves it into the smaller, equal or greater one.
    """
    divided = np.zeros(len(keys), bool) if divided is None else divided
    rows, sizes, depth = np.arange(len(keys)), np.array([len(keys)]), np.array([0])
    found = [(rows[:0], depth[:0], sizes[:0])]
    while rows.size:
        part = np.repeat(np.arange(len(sizes)), sizes)
        key = keys[rows, depth[part]]
        pivot = key[np.cumsum(sizes) - sizes + sizes // 2]
        other, moved = pivot[part], []
        for side in (key < other, key == other, key > other):
            at, equal = np.flatnonzero(side), len(moved) == 1
            own, here = part[at], rows[at]
            weight = np.bincount(own, weights[here], len(sizes)).astype(np.int64)
            split = np.bincount(own, divided[here], len(sizes)) > 0
            below = depth + equal
            if equal:
                hit = (pivot >= 0) & ((weight >= least) | (split & (below <= whole_from)))
                sample = np.zeros(len(sizes), np.int64)
                sample[own] = here
                found.append((sample[hit], below[hit], weight[hit]))
            kept = ((weight >= least) | (split & (below < whole_from))) \
                & (below < keys.shape[1]) & ((pivot >= 0) | (not equal)) & (weight > 0)
            moved.append((here[kept[own]], np.bincount(own, minlength=len(sizes))[kept],
                          below[kept]))
        rows, sizes, depth = (np.concatenate(column) for column in zip(*moved))
    return tuple(np.concatenate(column) for column in zip(*found))


def _merge(table: pa.Table) -> pa.Table:
    """Add up rows of the same phrase; groups stay in order."""
    same = ["route", "lang", "phrase", "common"]
    merged = table.group_by(same, use_threads=False).aggregate([("n", "sum")])
    return merged.rename_columns([*same, "n"]).select(table.column_names).cast(table.schema)


def _frequent(suffixes: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n) for phrases of two words or more with ``least`` occurrences."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["route"], SUFFIXES, _merge):
            lists = pc.split_pattern(table["phrase"].combine_chunks(), " ")
            words = lists.flatten().dictionary_encode()
            lengths = pc.list_value_length(lists).to_numpy()
            langs = table["lang"].combine_chunks().dictionary_encode()
            keys = np.full((len(table), longest + 1), -1, np.int32)
            keys[:, 0] = langs.indices.to_numpy()
            keys[:, 1:][np.arange(longest) < lengths[:, None]] = words.indices.to_numpy()
            row, length, n = equal_parts(
                keys, table["n"].to_numpy(), least, 3,
                table["common"].to_numpy())
            phrases = length > 2
            row, length, n = row[phrases], length[phrases] - 1, n[phrases]
            spelled = [words.dictionary.take(pa.array(keys[row, k], mask=length < k))
                       for k in range(1, longest + 1)]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(keys[row, 0])),
                 pc.binary_join_element_wise(*spelled, " ", null_handling="skip"),
                 pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    lead = F.when(F.col("common"), F.col("phrase")) \
        .otherwise(F.substring_index("phrase", " ", 2))
    # the number that orders the leads is cheaper to work out again than to send
    return suffixes.repartition("lang", lead) \
        .withColumn("route", F.xxhash64("lang", lead)).sortWithinPartitions("route") \
        .mapInArrow(sort, "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text",
                  lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(words, phrases): how often words, and phrases of two to ``longest``
    words, occur in each language, both as (lang, phrase, n).

    ``phrases`` has those with ``least`` occurrences or more, ``words`` all.
    A-Z counts as lower case.  The marks .,;:!? and line ends cut a text, and no
    phrase reaches over a cut.  Overlapping occurrences all count.  Null texts
    are empty; a null language is ``und``; repeated rows all count.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text, F.lit("")).alias("text"))
    words = stored(_suffix_counts(texts, 1, []).groupBy("lang", "phrase")
                   .agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where(F.col("n") > total * COMMON).select("phrase").distinct()
    suffixes = _suffix_counts(texts, longest, [row[0] for row in common.collect()])
    return words, stored(_frequent(suffixes, longest, least), "phrases")


def _scored(words: DataFrame, phrases: DataFrame, least: int, longest: int) -> DataFrame:
    """``phrases`` with the counts ``l`` and ``r`` of the two parts at the cut
    where they are tied least, and that tie as ``score``."""
    parts = stored(words.where(F.col("n") >= least).unionByName(phrases), "parts")
    word = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size(word) - 1)).alias("k")) \
        .withColumns({"first": F.array_join(F.slice(word, 1, F.col("k")), " "),
                      "rest": F.array_join(F.slice(word, F.col("k") + 1, longest), " ")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part),
                                      F.col("n").alias(count)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    tie = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]),
                          exact["l"] * exact["r"])
    return cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(tie.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _within_longer(phrases: DataFrame, longest: int) -> DataFrame:
    """(lang, phrase, longer): the greatest count of a longer phrase around each."""
    word = F.split("phrase", " ")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size(word) - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.size(word) - size + 1),
            lambda start: F.array_join(F.slice(word, start, size), " "))))
    return phrases.where(F.size(word) > 2) \
        .select("lang", F.explode(inner).alias("phrase"), "n") \
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000,
                 covered: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words are tied:
    (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times; its score is a * a / (l * r) in whole millionths, at the cut
    where that is lowest.  ``n`` is the number of words of the language.  A
    phrase is left out when a longer one around it has ``covered`` per cent of
    its occurrences or more.  Equal scores rank by ``a``, then by spelling.  See
    ``phrase_counts`` for what a word is and for nulls and repeated rows; a
    table without phrases gives no rows.
    """
    words, phrases = phrase_counts(docs, longest, least, text, lang)
    kept = _scored(words, phrases, least, longest) \
        .join(_within_longer(phrases, longest), ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")) \
        .where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
