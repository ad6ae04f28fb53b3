"""Notices, secrets, page texts, toxicity, archives and tokens.

All texts, credentials and pages here are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from eventide.llm import credentials, licenses, main_text, pieces, toxicity, web_archive


def test_notices_with_errors():
    search = licenses.NoticeSearch()
    count, spans = search.spans("All RIGHTS, reserved! x Licenced under teh Apache License; CC BY cc by")
    assert count == 13
    assert [(s["label"], s["word"], s["phrase"]) for s in spans] == [
        ("reserved", 0, True), ("apache", 4, False), ("cc-by", 9, True), ("cc-by", 11, True)]
    assert search.spans("all rights reservedly called cc bytes") == (
        6, [{"label": "reserved", "word": 0, "words": 3, "edits": 0, "phrase": False, "likeness": 1.0}])
    assert search.spans(None) == search.spans(" . ") == (0, [])


def test_misspelled_notices_beside_better_ones():
    good, bad, worse = "general public license", "general public licence", "genral public licence"
    for order in [(bad, good), (worse, bad, good), (good, bad, good), (bad, worse, bad), (bad,) * 9]:
        spans = licenses.NoticeSearch().spans(" or ".join(order))[1]
        assert [(s["word"], s["edits"]) for s in spans] == [
            (4 * i, [good, bad, worse].index(text)) for i, text in enumerate(order)]


def test_every_notice_within_its_edits_is_found():
    rng = random.Random(4)
    for notice, label, edits in licenses.NOTICES:
        for _ in range(40):
            letters = list(notice)
            for _ in range(edits):
                i = rng.randrange(1, len(letters) - 1)
                letters[i:i + 1] = rng.choice(["", letters[i] + "q", "q"])
            text = f"some words {''.join(letters)} more words"
            assert label in {s["label"] for s in licenses.NoticeSearch().spans(text)[1]}, text


@pytest.mark.parametrize("text, labels", [
    ("GNU Lesser General Public License", {"gpl", "lgpl"}),
    ("gnu afero general public licence", {"agpl"}),
    ("Creative Commons Attribution-NonCommercial 4.0", {"cc-by-nc"}),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", {"cc-by", "cc-by-sa"}),
    ("// SPDX-License-Identifier: Apache-2.0", {"apache"}),
    ("Permission to use, copy, modify, and/or distribute this software", {"isc"}),
    ("the general public has no license", set())])
def test_kinds_of_one_licence_have_their_own_labels(text, labels):
    assert {s["label"] for s in licenses.NoticeSearch().spans(text)[1]} == labels


def test_many_misspelled_notices_take_linear_time():
    text = "general public licence or " * 20_000
    start = time.monotonic()
    assert len(licenses.NoticeSearch().spans(text)[1]) == 20_000
    assert time.monotonic() - start < 30


def slow_secrets(text):
    found = []
    for order, rule in enumerate(credentials.RULES, 1):
        flags, pattern = (re.I, rule.pattern[4:]) if rule.pattern[:4] == "(?i)" else (0, rule.pattern)
        found += [(m.start(), order, m.end(), rule.kind) for m in re.finditer(pattern, text or "", flags)
                  if len(m[rule.group]) >= rule.least]
    return sorted(found)


def test_secrets(spark):
    rng = random.Random(5)
    parts = ["password=", "Secret : ", "api_key", "APIKEY=\"", "token=token=", "AKIA", "AKIA" + "Z9" * 7,
             "0af" * 12, "abc", "é😀", " ", "\n", "x" * 9, "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18,
             "xoxb-" + "12ab" * 4, "'", "=", ":", "secret=token: abcdefgh", "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + ".cc",
             "aws_secret_access_key = \"" + "aB3/" * 10, "AIza" + "x_9-Q" * 7, "sk_live_" + "4e" * 12,
             "SG." + "k" * 22 + "." + "v" * 43, "postgresql://me:pw1@host/db", "Redis://:pw@", "mysql://me@host"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(1, 25))), i) for i in range(300)]
    docs += [(900, None, 1), (901, "", 1), docs[0], docs[0], (None, docs[1][1], 1)]
    found = credentials.secrets(spark.createDataFrame(docs, "doc_id long, text string, digest int"))
    got = sorted(((r[0], [tuple(s) for s in r[1]]) for r in found.collect()), key=str)
    assert got == sorted(((d[0], slow_secrets(d[1])) for d in docs), key=str)
    assert credentials.secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trigram_queries():
    assert credentials.trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert credentials.trigram_query("[0-9a-f]{32,}") == []
    assert credentials.trigram_query("(abcd|xyz)+q") == [[{"abc", "bcd"}, {"xyz"}]]
    assert credentials.trigram_query("ab?cd") == [[{"abc", "bcd"}, {"acd"}]]
    assert credentials.trigram_query("(abc)?d") == []


PAGE = """<!doctype html><html><head><title>Site</title><style>p{}</style></head><body class=blog>
<header><a href=/>Home page of the site</a></header><nav><ul><li><a href=a>One<li><a href=b>Two</ul></nav>
<div class="cookie-notice">We use cookies &amp; such things, do you agree with all of them?</div>
<div id=main-content><h1>A  title</h1><p>First <b>bold</b>
 words &eacute;&#233;&lt;p&gt; here.<p>Second <a href=x>link</a> one<br>two</p><!-- <p>no</p> -->
<ul><li>item a<li>item b</ul><script>var t = "</p>";</script></div>
<aside>Read more of this</aside><form><p>Your name</p></form>
<section id="comments"><p>A reader comments at great length about the whole article.</p></section>
<footer>&copy; nobody</footer></body></html>"""


def test_page_text(spark):
    want = "A title\nFirst bold words éé<p> here.\nSecond link one two\nitem a\nitem b"
    assert main_text.main_text(PAGE) == want
    article = PAGE.replace("<div id=main-content>", "<article><header>").replace(
        "</h1>", "</h1></header>").replace("</script></div>", "</script></article>")
    assert main_text.main_text(article) == want
    rows = [(PAGE,), (None,), ("",), ("plain words",), ("<p>cut of",), ("<nav>menu</nav>",), ("<a href='",)]
    got = spark.createDataFrame(rows, "html string").select(main_text.page_text(F.col("html"))).collect()
    assert [r[0] for r in got] == [want, "", "", "plain words", "cut of", "", ""]


@pytest.mark.parametrize("name", ["content with-sidebar", "has-comments", "page no-header"])
def test_names_around_the_article_do_not_remove_it(name):
    want = main_text.main_text(PAGE)
    around = PAGE.replace("<body class=blog>", f'<body><div class="{name}">') \
        .replace("</body>", "</div></body>")
    for tag in ("article", "main"):
        page = around.replace("<div id=main-content>", f"<{tag}>") \
            .replace("</script></div>", f"</script></{tag}>")
        assert main_text.main_text(page) == want
    long = "Many words of the article stand here, one after the other. " * 9
    page = f'<nav>x</nav><div class="{name}"><p>{long}</p><p>{long}</p>' \
           f'<div class=comments><p>{long}</p></div></div><div class=footer>nobody</div>'
    assert main_text.main_text(page) == "\n".join([long.strip()] * 2)


def test_comments_longer_than_the_article_stay_out():
    reply = "<article><p>A reader writes far more than the author did.</p></article>"
    page = f"<div><p>A short article.</p><p>It has an end.</p></div><div id=comments>{reply * 3}</div>"
    assert main_text.main_text(page.replace("article>", "div>")) == "A short article.\nIt has an end."


def test_an_article_in_sections_is_whole():
    parts = [[f"Part {i} has paragraph {k} with quite a few words in it." for k in range(4)]
             for i in range(4)]
    sections = "".join(f"<section><h2>Part {i}</h2>{''.join(f'<p>{p}</p>' for p in part)}</section>"
                       for i, part in enumerate(parts))
    page = f"<nav><a href=x>Home</a></nav><div><h1>Title</h1>{sections}</div><footer>nobody</footer>"
    want = ["Title"] + [line for i, part in enumerate(parts) for line in (f"Part {i}", *part)]
    assert main_text.main_text(page) == "\n".join(want)


def test_icons_and_names_inside_the_article_remove_nothing():
    for icon in ("<svg/>", "<svg class=x />", "<svg><path/></svg>", "<object data=x>"):
        assert main_text.main_text(f"{icon}<p>Text after it.</p>") == "Text after it."
    words = "Words of the article stand here."
    for name in ("social-science", "ad-hoc", "related"):
        assert main_text.main_text(f"<article><p>{words}</p><p class={name}>More.</p></article>") \
            == f"{words}\nMore."
        assert name == "related" or main_text.main_text(
            f"<article><p>{words}</p><div class={name}>More.</div></article>") == f"{words}\nMore."
    for name in ("ad", "share-buttons", "ad-slot", "related-posts"):
        assert main_text.main_text(f"<article><p>{words}</p><div class={name}>Not this.</div></article>") \
            == words


def test_end_tags_without_a_start_take_linear_time():
    seconds = []
    for size in (4000, 16000):
        start = time.perf_counter()
        main_text.main_text("<div>" * size + "</b></section>" * size + "text")
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 10 * seconds[0]


def test_toxicity_of_texts_held_out(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choices("aeiostnr", k=rng.randint(2, 8))) for _ in range(400)]
    bad = ["gloopik", "vrunkel", "zaxomat"]

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(5, 200))
        return " ".join(words + rng.choices(bad, k=2) * toxic)

    docs = [(i, text(i % 5 == 0)) for i in range(900)] + [(9001, None), (9002, ""), (9003, "a")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)] + [(5000, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(table, labels, F.col("doc_id") % 3 != 1)
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(table, model).collect()}
    test = [i for i in range(900) if i % 3 == 1]
    right = np.mean([(scores[i] >= 0.3) == (i % 5 == 0) for i in test])
    assert right > 0.98
    assert scores[9001] == scores[9002] < 0.3
    for empty in (table.limit(0), table.where("doc_id % 5 = 1")):
        weights, bias = toxicity.fit(empty, labels)
        assert not weights.any() and bias < 0


def test_ngrams_of_slices_are_those_of_the_whole(monkeypatch):
    text = "".join(random.Random(7).choices("ab c", k=500))
    whole = set(toxicity.ngrams(text).tolist())
    monkeypatch.setattr(toxicity, "SLICE", 37)
    assert set(toxicity.ngrams(text).tolist()) == whole


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_archives_round_trip(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(web_archive, "READ_BYTES", 64)
    pages = [(i, f"http://x.example/{i} \n", f"é{'z' * (i % 6)}\r\n\r\n" * (i % 4)) for i in range(60)]
    pages += [(60, None, None), (61, "u", ""), (62, "u", "long " * 5000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    chunks = web_archive.read_archives(web_archive.write_archives(table, chunk_bytes=chunk_bytes),
                                       chunk_bytes).cache()
    payloads = {i: (h or "").encode() for i, _, h in pages}
    first = {}
    for i, data in payloads.items():
        first.setdefault(data, i)
    got = {int(r.record_id): r for r in web_archive.records(chunks).collect()}
    assert got.keys() == payloads.keys()
    for i, data in payloads.items():
        row = got[i]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.record_type == ("response" if first[data] == i else "revisit")
        assert row.refers_to == (None if first[data] == i else str(first[data]))
    parts = chunks.where("record_type = 'response'").orderBy("chunk").collect()
    for i in first.values():
        own = [r for r in parts if r.record_id == str(i)]
        assert b"".join(bytes(r.data) for r in own) == payloads[i]
        assert all(len(r.data) <= chunk_bytes for r in own)
    large = web_archive.records(web_archive.read_archives(
        web_archive.write_archives(table, revisit_min_bytes=10**6)))
    assert large.where("record_type = 'revisit'").count() == 0


def test_addresses_in_archives_keep_all_characters(spark):
    urls = ["http://x.example/a%20b?q=1#c", "http://x.example/straße/日本 1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string") \
        .withColumn("html", F.col("url"))
    found = web_archive.records(web_archive.read_archives(web_archive.write_archives(pages)))
    assert {r.record_id: r.uri for r in found.collect()} == {
        "0": urls[0], "1": "http://x.example/stra%C3%9Fe/%E6%97%A5%E6%9C%AC%201"}


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return pieces.Pieces(model_path())


@pytest.mark.parametrize("slice_size", [1_000_000, 7])
def test_pieces_equal_the_library(model, monkeypatch, slice_size):
    monkeypatch.setattr(pieces, "SLICE", slice_size)
    library, rng = sentencepiece.SentencePieceProcessor(model_file=model_path()), random.Random(8)
    parts = ["a", "b", " ", "  ", "the", "in", "▁", "\n", "é", "漢", "😀", "1", "-", "=", " t", "ing", "\0", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [" " * 3000 + "a", "a" * 3000, "日本語の文章です。" * 300, "=-" * 700, "<s>", "", " ", "ab" * 400,
              "".join(rng.choices(parts, k=900)).replace(" ", "")]
    ids, counts = model.encode_all(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library.encode(text)
        assert model.decode(own) == library.decode(own.tolist())


def test_a_full_cache_starts_anew(model, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_WORDS", 3)
    texts = ["one two three four", "four five", "one six seven"]
    assert [model.decode(model.encode(t)) for t in texts] == texts


def test_piece_columns(spark):
    encode, decode, round_trip = pieces.codec(spark, model_path())
    texts = [None, "", "two words", "two words", "é\n" * 50]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string") \
        .withColumn("ids", encode(F.col("text"))).withColumn("back", decode(F.col("ids"))) \
        .withColumn("both", round_trip(F.col("text"))).collect()
    assert all(tuple(r.both) == (r.ids, r.back) for r in rows)
    assert [r.back for r in sorted(rows)] == [t or "" for t in texts]
    assert rows[0].ids == []


def test_pieces_are_handed_on_before_the_batch_is_done():
    read = []

    def convert(part):
        read.append(len(part))
        return part

    rows = 2 * pieces.ROWS + 1
    parts = pieces._in_parts(iter([pa.array(range(rows)), pa.array([], pa.int64())]), convert)
    assert len(next(parts)) == pieces.ROWS and read == [pieces.ROWS]
    assert sum(map(len, parts)) == rows - pieces.ROWS
