"""Ready-to-run jobs: each takes a session and a folder of ``<table>.parquet`` inputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    decontaminate,
    language,
    license_scan,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality,
    sentencepiece_codec,
    toxicity,
    url_filter,
)
from quotelake.sources.tables import read_table


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: a fixed fold of its ID's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(5, 0))
    model = toxicity.fit_on_labels(spark, docs, labels)
    return toxicity.with_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the known ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_on_labels(docs.where(~held_out(5, 0)))
    return language.with_language(docs, model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), "lang_pred", "score", "language_shares"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(4, 2))
    model = quality.fit_on_labels(spark, docs, labels)
    return quality.with_quality(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def passages_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.without_repeated_passages(spark, docs).select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed"), "removed_lines"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.near_duplicate_classes(spark, docs).drop("key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it stands in the benchmark, and in which items."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontaminate.contamination(spark, docs, items).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "item_ids",
    )


SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rule or else by its vocabulary."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.with_url_verdicts(pages, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document, by fixed phrases and by similar notices."""
    found = license_scan.license_notices(spark, read_table(spark, folder, "documents"))
    similar = F.transform("blocks", lambda b: b["label"])
    best = F.array_max(F.transform("blocks", lambda b: b["containment"]))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", similar)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
        "blocks",
    )


def piece_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece IDs and of the text they decode to.

    ``model`` is the path of the model file, by default piece_bpe_32k.model in TOKENIZER_DIR.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        pieces = sentencepiece_codec.load_model(file.read())
    docs = read_table(spark, folder, "documents")
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return sentencepiece_codec.with_tokens(docs, pieces, keep=["doc_id"]).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"))


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048, and their checksum.

    ``vocabulary`` is the path of the token file, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = file.read()
    docs = read_table(spark, folder, "documents")
    return packing.packed_sequences(spark, docs, tokens, ["doc_id"], content=F.crc32("tokens")).withColumnRenamed("tokens", "ids_crc32")
