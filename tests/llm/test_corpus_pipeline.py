"""Stages of the corpus pipeline together.  All texts here are made up for the tests."""

import random

import corpus_pipeline
from eventide.llm.tables import stored


def test_edited_copies_of_many_lines_leave_one_whole_text(spark):
    rng = random.Random(5)
    lines = [[f"w{rng.randrange(5000)}" for _ in range(12)] for _ in range(20)]
    notice = "This notice stands on every site"
    rows = []
    for i in range(60):
        copy = [list(line) for line in lines]
        copy[i % 20][rng.randrange(12)] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, copy)), f"s{i % 20}", 0))
    rows += [(100 + i, f"{' '.join(f'u{i}x{k}' for k in range(40))}\n{notice}", f"s{i}", 0)
             for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    cleaned = stored(corpus_pipeline.drop_shared_lines(spark, docs, ""), "cleaned")
    kept = corpus_pipeline.drop_near_duplicates(spark, cleaned, "")
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts.keys() == {0, *range(100, 105)}
    assert texts[0] == rows[0][1]
    assert [i for i, text in texts.items() if notice in text] == [100]


def test_copies_lose_shared_lines_before_they_go(spark):
    text = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(20)]
    notice = "This notice stands on every site"
    rows = [(i, "\n".join([*text, f"edit{i}", notice]), f"s{i}", 0) for i in range(1, 5)]
    rows += [(10 + i, f"{' '.join(f'u{i}x{k}' for k in range(40))}\n{notice}", f"s{i}", 0)
             for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    cleaned = stored(corpus_pipeline.drop_shared_lines(spark, docs, ""), "cleaned")
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts == {1: rows[0][1], **{i: f"edit{i}" for i in range(2, 5)},
                     **{10 + i: rows[4 + i][1].split("\n")[0] for i in range(3)}}
    kept = corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()
    assert {r.doc_id for r in kept} == {1, 10, 11, 12}
