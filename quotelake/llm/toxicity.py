"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A document is a bag of sentences. A sentence is toxic with a probability from a logistic
model of its words and word stems; the document is toxic unless every sentence is clean (noisy-or):

    p(document) = 1 - product over sentences of (1 - p(sentence))

Training needs document labels only. Its gradient moves mostly through the sentences that
explain a toxic label, so the model learns which sentences offend and can point to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.shared import written
from quotelake.llm.words import blocks, with_text_columns, words

STEMS = (4, 5)  # bytes of a word's start: inflected and compound forms share them
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
TRAIN_DOCUMENTS = 4_000
TRAIN_CHARACTERS = 4_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the known words and stems, by ascending hash, and the bias of a sentence."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with stems as hashes, each word's sentence, each sentence's text and first word's place."""
    start, hashes, counts = words(data, offsets, STEMS)
    text = np.repeat(np.arange(len(counts)), counts)
    part = np.searchsorted(np.flatnonzero(SENTENCE_END[data]), start)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(part) != 0)
    return hashes, np.cumsum(new) - 1, text[new], start[new]


def fit(
    texts: list[str], toxic: np.ndarray, least_sentences: int = 4, least_excess: float = 4.0, steps: int = 100, bias: float = -10.0
) -> ToxicityModel:
    """Trains on whole texts by Adam on the noisy-or likelihood.

    A word gets a weight if at least ``least_sentences`` different sentences hold it and those in
    toxic documents exceed their expected number by ``least_excess`` standard deviations. Copies
    of a document repeat its sentences, which count once here. Without any such word the
    model calls everything clean. ``bias`` is the logit of a sentence of unknown words: low
    enough that a clean document of a thousand sentences stays clean.
    """
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)])
    hashes, sentence, text, _ = _sentences(data, offsets)
    toxic, n_texts = np.asarray(toxic, dtype=float), len(texts)
    content = np.zeros(len(text), np.uint64)
    np.add.at(content, sentence, hashes[:, 0])
    fresh = np.zeros(len(text), dtype=bool)
    fresh[np.unique(content, return_index=True)[1]] = True
    sentence = np.repeat(sentence, hashes.shape[1])[hashes.ravel() != 0]
    vocabulary, word = np.unique(hashes[hashes != 0], return_inverse=True)
    pairs = np.unique(sentence[fresh[sentence]] * np.int64(len(vocabulary) + 1) + word[fresh[sentence]])
    once, seen = np.divmod(pairs, len(vocabulary) + 1)
    held = np.bincount(seen, minlength=len(vocabulary)).astype(float)
    in_toxic = np.bincount(seen, toxic[text[once]], minlength=len(vocabulary))
    expected = held * (toxic[text[fresh]].mean() if len(text) else 0)
    frequent = (held >= least_sentences) & (in_toxic - expected >= least_excess * np.sqrt(expected + 1))
    number = np.cumsum(frequent) - 1
    sentence, word = sentence[frequent[word]], number[word[frequent[word]]]
    vocabulary = vocabulary[frequent]
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.zeros(0, np.float32), -20.0)
    # Start where each word alone would tell the label; the sentences then share the blame.
    weights = 2.0 * np.log((in_toxic + 1) / (held - in_toxic + 1) * (n_texts / toxic.sum() - 1))[frequent]
    state = np.zeros((2, len(vocabulary)))
    for step in range(1, steps + 1):
        p = _sigmoid(bias + np.bincount(sentence, weights[word], minlength=len(text)))
        clean = np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=n_texts)
        any_toxic = np.maximum(-np.expm1(clean), 1e-9)
        pull = np.where(toxic == 1, np.exp(clean) / any_toxic, -1.0)  # log-likelihood by p's logit, over p
        slope = pull[text] * p / n_texts
        gradient = np.bincount(word, slope[sentence], minlength=len(weights))
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        weights += 0.1 * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-5)
    return ToxicityModel(vocabulary, weights.astype(np.float32), bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _judge(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[dict]]]:
    """Scores of the texts, and their toxic sentences as character positions with scores."""
    hashes, sentence, text, place = _sentences(data, offsets)
    score, found = np.zeros(len(offsets) - 1), [[] for _ in offsets[1:]]
    if not len(hashes):
        return score, found
    logit = np.full(len(text), model.bias)
    if len(model.hashes):
        low = np.zeros(1 << 20, dtype=bool)  # most words have no weight; their low bits tell already
        low[model.hashes & np.uint64(len(low) - 1)] = True
        row, column = np.nonzero(low[hashes & np.uint64(len(low) - 1)])
        value = hashes[row, column]
        at = np.minimum(np.searchsorted(model.hashes, value), len(model.hashes) - 1)
        known = model.hashes[at] == value
        logit += np.bincount(sentence[row[known]], model.weights[at[known]], minlength=len(text))
    p = _sigmoid(logit)
    score = -np.expm1(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(score)))
    ends = np.flatnonzero(SENTENCE_END[data]) + 1
    for i in np.flatnonzero(p >= 0.5):
        low, high = offsets[text[i]], offsets[text[i] + 1]
        k = np.searchsorted(ends, place[i], side="right")
        stop = min(high, ends[k]) if k < len(ends) else high
        characters = (data[low:stop] & 0xC0) != 0x80
        before = int(characters[: place[i] - low].sum())
        found[text[i]].append({"start": before, "stop": int(characters.sum()), "score": float(p[i])})
    return score, found


SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()), T.StructField("score", T.DoubleType())]
    )
)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``toxic_sentences`` (character spans with their scores).

    The whole text is scored. A null text or one without words scores 0 and has no spans.
    Existing columns with these two names are replaced.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))

    def compute(column: pa.Array) -> list[pa.Array]:
        scores, found = [np.zeros(0)], []
        for _, _, data, offsets in blocks(column):
            score, sentences = _judge(model, data, offsets)
            scores.append(score)
            found += sentences
        return [pa.array(np.concatenate(scores)), pa.array(found, type=spans)]

    fields = [T.StructField("score", T.DoubleType()), T.StructField("toxic_sentences", SPANS)]
    return with_text_columns(docs, text_col, fields, compute, keep)


def fit_on_labels(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    documents: int = TRAIN_DOCUMENTS,
    characters: int = TRAIN_CHARACTERS,
) -> ToxicityModel:
    """Trains on labelled documents: ``labels`` holds doc_id and toxic (0, 1 or null).

    The driver gets the texts of at most ``documents`` IDs. Those with up to ``characters``
    characters come first, by a hash of the ID: in a short document the label says more about each
    sentence. Where they are too few, longer ones follow, the shortest first, as long as all
    together hold no more than ``documents`` times ``characters``.
    """
    labelled = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", "text").where(F.length("text") >= 1)
    sizes = texts.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size"))
    order = [F.greatest("size", F.lit(characters)), F.xxhash64("doc_id"), F.col("doc_id")]
    first = written(spark, sizes.join(labelled, "doc_id").orderBy(*order).limit(documents), "training")
    total = F.sum("size").over(Window.orderBy(*order))
    chosen = first.withColumn("total", total).where(F.col("total") <= documents * characters).select("doc_id", "toxic")
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").collect(), key=lambda r: (r.doc_id, r.text))
    return fit([r.text for r in rows], np.array([r.toxic for r in rows]))
