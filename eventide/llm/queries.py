"""The operators applied to whole tables: documents, embeddings and pages.

Each function takes a session and the folder that holds the tables, and
returns one row per document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (boilerplate, credentials, embeddings, licenses, main_text, mixture,
                          overlap, phrases, pieces, simhash, toxicity, web_archive)
from eventide.llm.tables import word_count
from eventide.sources.tables import read_table

#: Texts with a higher toxicity score count as toxic.
TOXIC = 0.3


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, as groups."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"), 0.98)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark texts, by 13-word windows."""
    found = overlap.contamination(read_table(spark, folder, "documents"),
                                  read_table(spark, folder, "benchmark"), 13, 20)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated", "items")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document; the base columns hold exact phrases only."""
    found = licenses.with_notices(read_table(spark, folder, "documents").select("doc_id", "text")) \
        .select("doc_id", "notices.*")
    base = F.filter("spans", lambda s: s["phrase"])
    word = lambda spans: F.transform(spans, lambda s: s["word"])
    label = lambda spans: F.transform(spans, lambda s: s["label"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(word(base)).alias("first_word"), F.array_max(word(base)).alias("last_word"),
        _joined(label(base)).alias("base_labels"), _joined(label(F.col("spans"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["likeness"])), F.lit(0.0))
        .alias("score"), "spans")


def line_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that three or more sources share."""
    return boilerplate.without_boilerplate(read_table(spark, folder, "documents")) \
        .select("doc_id", "n_lines", "n_shared", "n_removed", "text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where passwords, keys and tokens stand in each document."""
    found = credentials.secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(text(base), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return read_table(spark, folder, "pages") \
        .select("page_id", "url", main_text.page_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def held_out() -> Column:
    """Whether a document's id keeps it out of training: one in four."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), ~held_out())
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, one row per record."""
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    found = web_archive.records(web_archive.read_archives(
        web_archive.write_archives(pages), with_data=False))
    return found.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes",
                        "payload_digest", "record_type",
                        F.col("refers_to").cast(kind).alias("refers_to"), "uri")


def with_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, decoded): each text as piece ids, and the text they give back."""
    _, _, round_trip = pieces.codec(docs.sparkSession, model_path)
    return docs.select("doc_id", round_trip(F.col("text")).alias("pieces")) \
        .select("doc_id", "pieces.*")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text decoded from them.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(with_pieces(read_table(spark, folder, "documents"), path))


def piece_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash of three-word runs differs in at most 3 bits, as groups."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus.

    Sources weigh 5, 2 and 1 in turn, and no document is taken more than twice."""
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") - 1) % 3 + 1)
    plan = mixture.copies(read_table(spark, folder, "documents"), word_count(F.col("text")),
                          weight, share=1.5, limit=2.0)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words that are tied most firmly, per language."""
    return phrases.collocations(read_table(spark, folder, "documents"), longest=3, least=10,
                                top=2000)
