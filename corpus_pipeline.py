"""Cleans a corpus of documents for training and tokenises what is left.

Each stage takes (spark, documents, folder), where the folder holds the tables
beside the documents (labels, benchmark), and returns the documents it keeps;
the last returns their tokens.  ``run`` writes each stage's result to the
cluster's shared folder and starts the next one from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import boilerplate, overlap, queries, simhash, toxicity
from eventide.llm.tables import spare_names, stored
from eventide.sources.tables import read_table

#: Between two stages: whether the whole text was a near-duplicate of another.
COPY = "_is_near_copy"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    score, = spare_names(docs, "score")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), ~queries.held_out())
    return toxicity.with_toxicity(docs, model, name=score) \
        .where(F.col(score) < queries.TOXIC).drop(score)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many sources share, from every document; ``n_chars``
    follows the text.  Documents of which no line is left go.

    Without their shared lines, copies with different edits have nothing in
    common any more.  So a column ``COPY`` says which documents were copies as a
    whole.  A shared line stays in the first document that is no copy.
    """
    marked = simhash.with_copies(docs, shingle=3, radius=3, name=COPY)
    key, lines, _, removed = names = spare_names(marked, "key", "n_lines", "n_shared", "n_removed")
    cleaned = boilerplate.without_boilerplate(
        marked.withColumn(key, F.struct(COPY, "doc_id")), id_column=key, counts=names[1:])
    return cleaned.where((F.col(removed) == 0) | (F.col(removed) < F.col(lines))) \
        .withColumn("n_chars", F.when(F.col(removed) > 0, F.char_length("text"))
                    .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)) \
        .select(marked.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is near-duplicate, as a whole or
    without shared lines."""
    if COPY in docs.columns:
        docs = docs.where(~F.col(COPY)).drop(COPY)
    return simhash.representatives(docs, shingle=3, radius=3)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return overlap.without_benchmark(docs, read_table(spark, folder, "benchmark"), 13, 20)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decoded): the piece ids of each text, and the text they give back."""
    return queries.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"],
                                                  "piece_bpe_32k.model"))


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_shared_lines),
          ("near-duplicates", drop_near_duplicates), ("decontamination", drop_benchmark),
          ("tokens", tokenise)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the tokens."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
