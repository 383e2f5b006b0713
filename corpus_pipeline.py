"""A corpus pipeline: from raw documents to clean, unique, tokenised training text.

Each stage takes the session, the documents its predecessor kept and the folder of the other
tables. Every stage's result is written to shared storage and read again by the next one,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import decontaminate, line_dedup, near_duplicates, sentencepiece_codec, toxicity
from quotelake.llm.shared import document_key, written
from quotelake.sources.tables import read_table

TOXIC_SCORE = 0.5


def _found(docs: DataFrame, result: DataFrame, names: list[str]) -> DataFrame:
    """The rows of ``docs``, as the struct ``row``, with the columns ``names`` that an operator gave
    their document. Operators get the ID and the text alone, so no column of ``docs`` can clash."""
    keyed = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id"), F.col("text")).alias("key"))
    return keyed.join(result.select("key", *names), "key", "left")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    model = toxicity.fit_on_labels(spark, docs, read_table(spark, folder, "labels"))
    judged = toxicity.with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return judged.where(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one holds; n_chars, if there, follows the text."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    kept = line_dedup.without_repeated_passages(spark, rows)
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest ID of each class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(spark, docs.select("doc_id", "text"))
    kept = _found(docs, classes.where("first"), ["first"]).where("first")
    return kept.dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage of a whole window; shorter items prove nothing."""
    found = decontaminate.contamination(spark, docs.select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    whole = F.exists("passages", lambda p: p["size"] >= decontaminate.WINDOW_WORDS)
    hit = found.groupBy("key").agg(F.max(whole).alias("hit"))
    return _found(docs, hit, ["hit"]).where(~F.coalesce("hit", F.lit(False))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their SentencePiece IDs (``tokens``), how many these are, and the text they
    decode to; columns of the input with these three names are replaced.

    The model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = sentencepiece_codec.load_model(file.read())
    kept = [c for c in docs.columns if c != "text"]
    return sentencepiece_codec.with_tokens(docs, model, keep=kept).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name)
    return docs
