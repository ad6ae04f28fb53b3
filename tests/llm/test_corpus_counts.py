"""Prefix trees, source mixing and collocations against brute force.

All turns and texts here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import mixture, phrases, prefixes
from eventide.llm.tables import word_count

TURNS = "conv_id long, turn long, role string, text string, n_convs int"


def tree_by_hand(turns, conversations=()):
    """The rows of ``prefix_tree``, from whole lists of turns."""
    by_conv = defaultdict(list)
    for c in conversations:
        by_conv[c] = []
    for c, turn, role, text, *_ in turns:
        if c is not None:
            by_conv[c].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(set)
    for c, rows in by_conv.items():
        rows.sort()
        for d in range(len(rows) + 1):
            members[tuple(r[2:] for r in rows[:d])].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    def saved(path):
        return (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) \
            if path else 0

    return sorted(
        (min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]),
         len(children[p]), sum(not children[q] for q in below(p)), sum(map(saved, below(p))),
         hashlib.sha256(",".join(map(str, sorted(
             c for c in members[p] if len(by_conv[c]) == len(p)))).encode()).hexdigest())
        for p in members)


def conversations(seed=1):
    rng = random.Random(seed)
    starts = [("user", "Hello  there"), ("user", "hello\tthere"), ("system", "Be brief."), (None, "")]
    rows = []
    for c in range(60):
        turns = rng.choices(starts, k=rng.randint(1, 5)) if c % 3 else [starts[0]] * 2
        rows += [(c, i if i else None, role, text, 1) for i, (role, text) in enumerate(turns)]
    rows += [(100, i, "user", "again", 1) for i in range(30)]
    rows += [(101, i, "user", "again", 1) for i in range(33)]
    rows += [(102, 5, "user", "b", 1), (102, 5, "user", "a", 1), (102, 5, "user", "a", 1)]
    return rows + [(None, 0, "user", "left out", 1), (103, 0, None, None, 1)]


@pytest.mark.parametrize("band, popular", [(4096, 10_000), (4, 5)])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, band, popular):
    monkeypatch.setattr(prefixes, "BAND", band)
    monkeypatch.setattr(prefixes, "POPULAR", popular)
    monkeypatch.setattr(prefixes, "IDS", 7)
    rows = conversations()
    turns = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(7,), (500,), (500,), (None,)], "conv_id long")
    got = prefixes.prefix_tree(turns, silent)
    assert sorted(map(tuple, got.collect())) == tree_by_hand(rows, [500])


def test_prefix_tree_of_no_conversations(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).collect() == []


def test_equal_digests_share_a_slot_and_no_slot_is_free():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-5, 5, (2, 5000))
    slot, n = prefixes.perfect_slots(a, b)
    assert len({*zip(a, b)}) == n == len({*zip(a, b, slot)})
    assert set(slot) == set(range(n))


DOCS = "doc_id long, text string, source string, lang string, target int, phrase string"


def sized(n, source, seed=0):
    rng = random.Random(seed)
    return [(i, " ".join(["w"] * int(rng.paretovariate(1) * 9)), source, "en", 0, "")
            for i in range(n)]


def plan(docs, **options):
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") - 1) % 3 + 1)
    return mixture.copies(docs, word_count(F.col("text")), weight, share=1.5, **options)


@pytest.mark.parametrize("bucket", [20_000, 20])
def test_each_source_comes_near_its_target(spark, monkeypatch, bucket):
    monkeypatch.setattr(mixture, "BUCKET", bucket)
    rows = sized(3000, "a") + sized(900, "b", 1) + sized(40, None, 2) + sized(1, "c") \
        + [(9, None, "d", "en", 0, ""), (10, " ", "a", "en", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = plan(docs)
    assert got.count() == len(rows)
    assert got.where("copies > 2 or copies < 0 or (size = 0 and copies > 0)").count() == 0
    sums = got.groupBy("source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("size").alias("longest"))
    for r in sums.collect():
        assert r["target"] <= 2 * r["source_size"]
        # documents of other buckets can't make up for a very long one
        assert abs(r["taken"] - r["target"]) <= (60 if bucket > 20 else r["longest"])
    again = plan(docs.repartition(7))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100, 5), ("b", 1000, 2), ("c", 1000, 1), ("d", 0, 9)],
                                  "source string, source_size long, w int")
    got = {r["source"]: r["target"]
           for r in mixture.source_targets(sizes, F.col("w"), 1.5, 2.0).collect()}
    assert got == {"a": 200.0, "b": pytest.approx(5900 / 3), "c": pytest.approx(2950 / 3), "d": 0.0}


def test_rounding_keeps_the_words_and_favours_no_document():
    size = np.array([1.0, 50, 3, 3, 20, 7, 0])
    chance = np.array([0.5, 0.3, 0.25, 1, 0.9, 0.5, 0])
    mean = np.zeros(7)
    for seed in range(4000):
        got, left = mixture.round_chances(size, chance, np.random.default_rng(seed).random)
        assert np.isclose(size @ got, size @ chance)
        assert all(c in (0, 1) for i, c in enumerate(got) if i != left)
        mean += got / 4000
    assert np.allclose(mean, chance, atol=0.04)


def test_repeated_rows_share_copies_and_are_mixed_alike(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "en", 0, "")] * 4 + [(None, "c", None, "en", 3, "x")],
                                 DOCS)
    got = plan(docs)
    assert got.where("doc_id = 1").agg(F.sum("copies")).first()[0] in (5, 6, 7)
    taken = mixture.mixed(docs, got)
    assert taken.columns == docs.columns and taken.where("doc_id = 1").count() in (4, 8)
    assert plan(docs.limit(0)).collect() == []


def collocations_by_hand(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a for q, b in frequent.items()
                   if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("common", [phrases.COMMON, 0.0, 1.0])
def test_collocations_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(phrases, "COMMON", common)
    monkeypatch.setattr(phrases, "SUFFIXES", 500)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 3000)
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "New", "York", "É", "é", "\x1f", "a\xa0b", "日本", "x" * 300]
    ends = [" ", " ", "  ", "\t", ", ", ".\n", "\x0b"]
    rows = [("".join(rng.choices(vocabulary, range(11, 0, -1))[0] + rng.choice(ends)
                     for _ in range(rng.randint(1, 80))), rng.choice(["en", "de", None, "x y"]))
            for _ in range(150)]
    rows += [("in New York City " * 3000, "en"), (None, "en"), ("", None), (" ., ", "fr")] + rows[:9] * 3
    docs = spark.createDataFrame([(1, t, "s", lang, 0, "taken") for t, lang in rows], DOCS)
    got = phrases.collocations(docs, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == collocations_by_hand(rows, 10, 40)


def test_collocations_of_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
