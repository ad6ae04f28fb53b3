"""Near-duplicates, spread lines and benchmark passages against brute force.

All texts and vectors here are made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import boilerplate, components, embeddings, overlap, simhash

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOC = "doc_id long, text string, source string, id string, _id int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_of(n, links):
    """The smallest member of each element's group."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def texts(seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß9", "日本"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 90))) for _ in range(25)]
    near = [re.sub(r"^\S+", "Other", t) for t in base[:12]]
    return base + near + base[:5] * 3 + [None, "", "  \n ", "one", "one two", "ONE two", "x " * 3000]


def rows_of_texts():
    rows = [(i, t, f"s{i % 7}", "same name", i) for i, t in enumerate(texts())]
    return rows + [rows[3], rows[3], (None, "no id here at all", None, None, None)]


@pytest.mark.parametrize("links", [[], [(5, 5), (None, 2)], [(i, i + 1) for i in range(40)],
                                   [(0, i) for i in range(1, 50)] + [(60, 61), (61, 99)]])
def test_components(spark, links):
    found = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    links = [(a, b) for a, b in links if a is not None and a != b]
    root = groups_of(100, links)
    assert {tuple(r) for r in found} == {(n, root[n]) for link in links for n in link}
    assert len(found) == len({n for link in links for n in link})


def slow_fingerprint(text, shingle=3):
    words = re.findall("[^\x20\x09-\x0D]+", lower(text))
    parts = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] \
        or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("at_once", [200_000, 4])
def test_fingerprints(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", at_once)
    for text in texts() + ["a b c d e f g h", "a b c d  "]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("tile_rows", [4096, 2])
def test_simhash_groups(spark, tile_rows):
    rows = rows_of_texts()
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOC), radius=10,
                                    tile_rows=tile_rows).collect()
    prints = [slow_fingerprint(r[1]) for r in rows]
    root = groups_of(len(rows), [(i, j) for i in range(len(rows)) for j in range(i)
                                 if (prints[i] ^ prints[j]).bit_count() <= 10])
    least = defaultdict(list)
    for r, group in zip(rows, root):
        least[group] += [r[0]] if r[0] is not None else []
    want = [(r[0], p, min(least[g], default=None)) for r, p, g in zip(rows, prints, root)]
    assert sorted(((r[0], r[1] % 2**64, r[2]) for r in found), key=str) == sorted(want, key=str)


def test_one_text_of_each_group_stays(spark):
    docs = spark.createDataFrame(rows_of_texts(), DOC)
    kept = simhash.representatives(docs).collect()
    heads = {r.doc_id for r in simhash.near_duplicates(docs).collect() if r.doc_id == r.component_id}
    assert kept[0].__fields__ == docs.columns
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(heads - {None})
    assert sum(r.doc_id is None for r in kept) == 1
    assert simhash.representatives(docs.limit(0)).count() == 0


def test_one_text_of_each_group_without_ids_stays(spark):
    words = [f"w{i}" for i in range(300)]
    near = [" ".join(words[:i] + ["other"] + words[i + 1:]) for i in range(0, 300, 30)]
    rows = [(None, t, "s", "x", i) for i, t in enumerate(near + near[:3] + ["alone here"] * 4)]
    rows += [(7, "with an id", "s", "x", 1), (None, "with an id", "s", "x", 2)]
    kept = simhash.representatives(spark.createDataFrame(rows, DOC), radius=12).collect()
    assert sorted((r.doc_id or 0, r.text in near) for r in kept) == [(0, False), (0, True), (7, False)]


@pytest.mark.parametrize("tile_rows", [2048, 5])
def test_vector_groups(spark, tile_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 16))
    vectors = [(centres[i % 8] + rng.normal(size=16) * 0.12).astype(np.float32).tolist()
               for i in range(90)]
    vectors += vectors[:4] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15,
                              [float("inf")] * 16, [1.0] * 3]
    rows = [(i, v, None if i % 11 == 0 else i % 2) for i, v in enumerate(vectors)]
    found = embeddings.near_duplicates(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"), tile_rows=tile_rows).collect()

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array(v, dtype=np.float64) for v in (a[1], b[1]))
        with np.errstate(all="ignore"):
            return bool(x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98)

    links = [(i, j) for i in range(len(rows)) for j in range(i) if linked(rows[i], rows[j])]
    root, degree = groups_of(len(rows), links), np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert len(links) > 40
    assert sorted(tuple(r) for r in found) == [(i, degree[i], root[i], root[i] == i)
                                               for i in range(len(rows))]


def test_rounded_products_are_within_their_bound():
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(200, 1100))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    q, scale, length, error = embeddings.quantise(unit)
    near = embeddings._products(q, q) * scale[:, None] * scale
    assert (np.abs(near - unit @ unit.T) <= length[:, None] * error + error[:, None] + 1e-9).all()


def test_lines_on_many_sites_go_but_once(spark):
    shared = "Shared by all sites"
    docs = [(i, f"own line {i}\n{shared}\n\n{'pair' if i < 2 else i}", f"s{i % 12}", "x", i)
            for i in range(40)]
    docs += [(50, None, "s1", "x", 1), (51, "", None, "x", 1), docs[7]]
    table = spark.createDataFrame(docs, DOC)
    found = boilerplate.without_boilerplate(table, min_sites=3).collect()
    assert len(found) == len(docs)
    for r in found:
        text = next(d[1] for d in docs if d[0] == r.doc_id)
        if text and r.doc_id:
            assert r.text == text.replace(shared + "\n", "") and r.n_removed == 1
        else:
            assert r.text == text and r.n_removed == 0
        assert r.n_lines == (3 if text else 0) and r.n_shared == bool(text)
    assert boilerplate.without_boilerplate(table.limit(0)).count() == 0


def test_site_counts_near_the_threshold_are_exact(spark):
    rows = [(n * 100 + i, f"line {n}", f"site {i}") for n in range(30, 70) for i in range(n)]
    lines = boilerplate._lines(spark.createDataFrame(rows, "doc_id int, text string, source string"),
                               "doc_id", "text", "source")
    assert boilerplate.widespread_lines(lines, 50).count() == 20


def slow_overlap(docs, items, window, one_in):
    where = defaultdict(set)
    for item, text in items:
        words = WORDS.findall(lower(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            where[tuple(words[i:i + size])].add(item)
    for doc, text, *_ in docs:
        words, hit, found = WORDS.findall(lower(text)), set(), set()
        for size in {len(w) for w in where}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in where:
                    hit.update(range(i, i + size))
                    found |= where[tuple(words[i:i + size])]
        yield (doc, len(words), len(hit), sorted(str(f) for f in found if f is not None),
               bool(hit) and one_in * len(hit) >= len(words))


@pytest.mark.parametrize("window", [13, 8, 6, 3])
def test_benchmark_passages(spark, window):
    docs = rows_of_texts()
    whole = [d[1] for d in docs if d[1] and len(d[1].split()) > 30]
    rng = random.Random(window)
    items = [(i, " ".join(t.upper().split()[k:k + rng.choice([5, 12, 13, 14, 30])]))
             for i, t in enumerate(whole[:20]) for k in [rng.randint(0, 15)]]
    items += [(90, None), (91, "..."), (92, "one, two"), (93, "x x x x x"), (None, items[0][1]), items[1]]
    table = spark.createDataFrame(docs, DOC)
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = overlap.contamination(table, bench, window)
    rows = found.drop("digest").collect()
    want = list(slow_overlap(docs, items, window, 20))
    assert sorted((tuple(r) for r in rows), key=str) == sorted(want, key=str)
    clean = overlap.without_benchmark(table, bench, window)
    assert clean.columns == table.columns
    assert clean.count() == sum(not w[-1] for w in want)
    assert overlap.contamination(table, bench.limit(0), window).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("stretch", [256, 20, 1])
def test_passages_across_stretches_are_found(spark, monkeypatch, stretch):
    monkeypatch.setattr(overlap, "STRETCH", stretch)
    docs = [(1, " ".join(f"a{i}" for i in range(1000)))]
    items = [(i, " ".join(f"a{j}" for j in range(i, i + 15))) for i in range(0, 980, 37)]
    found = overlap.contamination(spark.createDataFrame(docs, "doc_id int, text string"),
                                  spark.createDataFrame(items, "item_id int, text string")).first()
    assert (found.n_hit, len(found["items"])) == (15 * len(items), len(items))
