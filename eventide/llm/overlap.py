"""Training texts that contain passages of a benchmark, by winnowing.

Each run of ``GRAM`` words has a hash.  Of every ``spread`` neighbouring runs
only the one with the smallest hash is kept as a fingerprint, on either side.
A shared span of ``GRAM + spread - 1`` words (one window) then always holds a
run that both sides kept, so a join on fingerprints finds every place where a
whole window may stand, and only the windows around those places are compared
word by word.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import bind, broadcast_if_small, lower_ascii, spare_names, stored

#: Words in a hashed run; shorter windows hash whole.
GRAM = 6
#: What separates words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a text that are looked at together.
STRETCH = 256
#: Low bits of a fingerprint hold its place in the stretch; equal hashes within a
#: window keep their order by it.
_PLACE = (1 << 20) - 1


def words_of(text: Column) -> Column:
    """The words of ``text`` in lower case (A-Z only); none for null."""
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def _every(count: Column, value) -> Column:
    """``value(i)`` for i from 0 to ``count`` - 1."""
    indices = F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(indices, value)


def _fingerprints(words: Column, window: int) -> Column:
    """(hash, place) of the runs kept for windows of ``window`` words."""
    gram = min(GRAM, window)

    def marks(hashes: Column) -> Column:
        return _every(F.size(hashes) - (gram - 1), lambda i: F.xxhash64(
            *[F.get(hashes, i + j) for j in range(gram)])
            .bitwiseAND(~_PLACE).bitwiseOR(i.bitwiseAND(F.lit(_PLACE)).cast("long")))

    def least(values: Column, spread: int) -> Column:
        """The smallest of each ``spread`` neighbours, from pairs of pairs."""
        if spread == 1:
            return values
        half = 1 << (spread - 1).bit_length() - 1
        return bind(least(values, half), lambda v: _every(
            F.size(v) - (spread - half),
            lambda i: F.least(F.get(v, i), F.get(v, i + (spread - half)))))

    return F.array_distinct(bind(bind(F.transform(words, lambda w: F.xxhash64(w)), marks),
                                 lambda v: least(v, window - gram + 1)))


def benchmark_windows(benchmark: DataFrame, window: int, item: str = "item_id",
                      text: str = "text") -> DataFrame:
    """(length, passage, item) for every window of every benchmark text; a text
    of fewer words is one window, one without words has none."""
    words = benchmark.select(F.col(item).alias("item"), words_of(F.col(text)).alias("words"))
    size = F.least(F.lit(window), F.size("words"))
    return words.where(F.size("words") > 0) \
        .select("item", "words", size.alias("length"),
                F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at")) \
        .select("length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ")
                .alias("passage"), "item").distinct()


def _marks(words: Column, lengths: list[int]) -> Column:
    """(length, mark) of the runs kept for windows of each of ``lengths``."""
    return F.concat(*[F.transform(_fingerprints(words, n), lambda mark: F.struct(
        F.lit(n).alias("length"), mark.alias("mark"))) for n in lengths])


def _run(mark: str) -> Column:
    return F.col(mark).bitwiseAND(~_PLACE).alias("run")


def _kept_runs(passages: DataFrame, lengths: list[int]) -> DataFrame:
    """Distinct hashes of the runs kept in whole windows: (length, run)."""
    kept = [passages.where(F.col("length") == n)
            .select("length", F.explode(_fingerprints(F.split("passage", " "), n)).alias("mark"))
            for n in lengths]
    return reduce(DataFrame.union, kept).select("length", _run("mark")).distinct()


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` in stretches of ``STRETCH`` words, each followed by as many words
    as let every window start in one stretch and end in it: (id, digest, first, words)."""
    return docs.select("id", "digest", F.explode(bind(F.col("words"), lambda words: _every(
        F.ceil(F.size(words) / STRETCH), lambda i: F.struct(
            (i * STRETCH).alias("first"),
            F.slice(words, i * STRETCH + 1, STRETCH + window - 1).alias("words"))))).alias("part")) \
        .select("id", "digest", "part.first", "part.words")


def _places(docs: DataFrame, passages: DataFrame, lengths: list[int]) -> DataFrame:
    """Where windows stand in ``docs``: (id, digest, start, length, passage)."""
    runs = broadcast_if_small(stored(_kept_runs(passages, lengths), "runs"))
    length, at = F.col("length"), F.col("mark").bitwiseAND(_PLACE)
    before = length - F.least(length, F.lit(GRAM))
    return _stretches(docs, max(lengths)) \
        .select("id", "digest", "first", "words", F.inline(_marks(F.col("words"), lengths))) \
        .withColumn("run", _run("mark")).join(runs, ["length", "run"], "left_semi") \
        .select("id", "digest", "first", "words", "length", F.explode(F.sequence(
            F.greatest(at - before, F.lit(0)), F.least(at, F.size("words") - length))).alias("at")) \
        .select("id", "digest", (F.col("first") + F.col("at")).cast("int").alias("start"), "length",
                F.array_join(F.slice("words", (F.col("at") + 1).cast("int"), length), " ")
                .alias("passage")) \
        .join(broadcast_if_small(passages.select("passage"), 50_000), "passage", "left_semi") \
        .distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  one_in: int = 20, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, a ``digest`` of its text, ``n_words``,
    ``n_hit`` (words inside any benchmark window), ``items`` (sorted ids, as
    strings, of the benchmark texts with a window here) and ``contaminated``:
    at least one word in ``one_in`` is hit.

    Null and empty texts have no words and no hits.  Repeated rows each get
    their own result.  Benchmark texts without words match nothing, those
    without an id count as hits but name no item.  Other columns are not read.
    Time and memory grow in step with the length of a text.
    """
    wanted = stored(benchmark_windows(benchmark, window, item_id, item_text), "windows")
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("digest"),
                       words_of(F.col(text)).alias("words"))
    lengths = sorted(r.length for r in wanted.select("length").distinct().collect())
    if not lengths:
        return rows.select(F.col("id").alias(doc_id), "digest",
                           F.size("words").cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"),
                           F.lit(False).alias("contaminated"))
    passages = stored(wanted.select("length", "passage").distinct(), "passages")
    places = stored(_places(rows, passages, lengths), "places")
    covered = places.groupBy("id", "digest").agg(F.size(F.array_distinct(F.flatten(F.collect_list(
        F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))))
        .cast("long").alias("n_hit"))
    items = places.select("id", "digest", "passage").distinct() \
        .join(wanted.select("passage", F.col("item").cast("string").alias("item")), "passage") \
        .groupBy("id", "digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = stored(covered.withColumnRenamed("id", "_id").withColumnRenamed("digest", "_digest")
                   .join(items, F.col("_id").eqNullSafe(F.col("id"))
                         & (F.col("_digest") == F.col("digest")))
                   .select("_id", "_digest", "n_hit", "items"), "found")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.select("id", "digest", F.size("words").cast("long").alias("n_words")) \
        .join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")),
              "left") \
        .select(F.col("id").alias(doc_id), "digest", "n_words", n_hit.cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      one_in: int = 20, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` without its contaminated rows."""
    own_id, digest = spare_names(docs, "id", "digest")
    bad = stored(contamination(docs, benchmark, window, one_in, doc_id, text)
                 .where("contaminated").select(F.col(doc_id).alias(own_id),
                                               F.col("digest").alias(digest)).distinct(),
                 "contaminated")
    return docs.join(broadcast_if_small(bad), docs[doc_id].eqNullSafe(F.col(own_id))
                     & (F.xxhash64(docs[text]) == F.col(digest)), "left_anti")
