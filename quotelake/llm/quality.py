"""Text quality by a support vector machine over naive Bayes features (NB-SVM).

A text is described by which n-grams it holds, taken from three sequences: its *words*, the *shapes* of
its characters (lower case, upper case, digit, space, line end, each punctuation mark) and the
*repetition* of its words (new, same as the one before, same as two before). The last two also
judge texts in words never seen. Each n-gram is an indicator in a hashed table; words have their own
part of it, so that a long text's many words don't cover the others.

Training scales every indicator by the log ratio of its frequency in good and bad texts, fits
a linear hinge-loss model on these by dual coordinate descent, and turns margins into
probabilities with a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.words import blocks, mix, with_text_columns, words

FORM_FEATURES = 1 << 14  # shapes and repetition
WORD_FEATURES = 1 << 15
FEATURES = FORM_FEATURES + WORD_FEATURES
CHARACTER_GRAMS = 4
REPETITION_GRAMS = 4
WORD_GRAMS = 2
TRAIN_DOCUMENTS = 4_000
_BYTE = np.arange(256)
#: Every byte's shape: letters of either case, digits and bytes beyond ASCII are one shape each.
SHAPE = np.select(
    [(_BYTE >= 97) & (_BYTE <= 122), (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57), _BYTE >= 128],
    [97, 65, 48, 97], _BYTE,
).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """Per feature its weight (ratio and hinge weight multiplied) and squared ratio; bias; the curve's slope and shift."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def _mark(flags: np.ndarray, text: np.ndarray, symbols: np.ndarray, longest: int, salt: int) -> None:
    """Sets the flags of all n-grams of ``symbols`` that lie in one text; the table's width is a power of 2."""
    key = np.zeros(len(symbols), dtype=np.uint32)
    for n in range(1, longest + 1):
        size = len(symbols) - n + 1
        if size <= 0:
            return
        key = key[:size] * np.uint32(0x01000193) + symbols[n - 1 :] + np.uint32(1)
        feature = ((key ^ np.uint32(salt + n)) * np.uint32(0x9E3779B1)) >> np.uint32(33 - flags.shape[1].bit_length())
        inside = text[:size] == text[n - 1 :]
        flags[text[:size][inside], feature[inside]] = True


def indicators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: whether it holds each hashed n-gram."""
    flags = np.zeros((len(offsets) - 1, FEATURES), dtype=bool)
    form, vocabulary = flags[:, :FORM_FEATURES], flags[:, FORM_FEATURES:]
    _mark(form, np.repeat(np.arange(len(flags), dtype=np.int32), np.diff(offsets)), SHAPE[data], CHARACTER_GRAMS, 17)
    _, hashes, counts = words(data, offsets)
    text = np.repeat(np.arange(len(flags), dtype=np.int32), counts)
    again = np.zeros(len(hashes), dtype=np.uint32)
    for back in (2, 1):
        if len(hashes) > back:
            again[back:][(hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])] = back
    _mark(form, text, again, REPETITION_GRAMS, 5003)
    _mark(vocabulary, text, hashes.astype(np.uint32), WORD_GRAMS, 7001)
    return flags


def fit(held: list[np.ndarray], good: np.ndarray, cost: float = 0.1, passes: int = 20, seed: int = 11) -> QualityModel:
    """Trains on the features that each text holds and its label (1 good, 0 bad).

    With labels of one kind only, every text gets the same score, near that label.
    """
    good = np.asarray(good, dtype=float)
    if not len(held) or good.min() == good.max():
        return QualityModel(np.zeros((2, FEATURES)), 0.0, 1.0, 3.0 if not len(held) or good[0] else -3.0)
    sign = np.where(good == 1, 1.0, -1.0)
    counts = np.ones((2, FEATURES))
    for features, label in zip(held, good.astype(int)):
        counts[label, features] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratio = np.log(counts[1] / counts[0])
    norm = np.array([np.sqrt((ratio[f] ** 2).sum() + 1) for f in held])
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(held))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(held)):
            f, x = held[i], ratio[held[i]] / norm[i]
            slope = sign[i] * (weights[f] @ x + bias) - 1
            new = min(max(alpha[i] - slope / (x @ x + 1), 0.0), cost * len(held) / (2 * (good == good[i]).sum()))
            weights[f] += (new - alpha[i]) * sign[i] * x
            bias += (new - alpha[i]) * sign[i]
            alpha[i] = new
    margin = np.array([weights[f] @ ratio[f] / n for f, n in zip(held, norm)]) + bias
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton's method on the logistic likelihood, slightly drawn to slope 1
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        v = p * (1 - p)
        first = np.array([((good - p) * margin).sum() - (slope - 1), (good - p).sum()])
        second = np.array([[(v * margin**2).sum() + 1, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-3]])
        step = np.linalg.solve(second, first)
        slope, shift = slope + np.clip(step[0], -1, 1), shift + np.clip(step[1], -1, 1)
    return QualityModel(np.stack([weights * ratio, ratio**2]), float(bias), float(slope), float(shift))


def _scores(model: QualityModel, column: pa.Array) -> list[pa.Array]:
    found = [np.zeros(0)]
    for _, _, data, offsets in blocks(column):
        for low in range(0, len(offsets) - 1, 256):
            own = offsets[low : low + 257]
            held = np.flatnonzero(indicators(data[own[0] : own[-1]], own - own[0]))
            weight, square = (np.bincount(held // FEATURES, w[held % FEATURES], minlength=len(own) - 1) for w in model.weights)
            margin = weight / np.sqrt(square + 1) + model.bias
            found.append(1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30))))
    return [pa.array(np.concatenate(found).astype(np.float64))]


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``, the probability that the whole text is good; replaces a column of that name.

    Null and empty texts hold no n-gram and all get the same score.
    """
    return with_text_columns(docs, text_col, [T.StructField("score", T.DoubleType())], partial(_scores, model), keep)


def _held_features(column: pa.Array) -> list[pa.Array]:
    made = []
    for _, _, data, offsets in blocks(column):
        for low in range(0, len(offsets) - 1, 256):
            own = offsets[low : low + 257]
            made += [np.flatnonzero(row).astype(np.int32) for row in indicators(data[own[0] : own[-1]], own - own[0])]
    return [pa.array(made, type=pa.list_(pa.int32()))]


def fit_on_labels(spark: SparkSession, docs: DataFrame, labels: DataFrame, documents: int = TRAIN_DOCUMENTS) -> QualityModel:
    """Trains on labelled documents: ``labels`` holds doc_id and quality (0, 1 or null).

    The driver gets the features, not the texts, of at most ``documents`` documents, chosen by
    a hash of the ID; executors read those texts whole. A bound on the hash, taken from the number of
    labelled documents, keeps all others from leaving their tasks.
    """
    labelled = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    count, order = labelled.count(), F.xxhash64("doc_id")
    if count > 2 * documents:
        labelled = labelled.where(order < -(1 << 63) + (2 * documents << 64) // count)
    chosen = labelled.orderBy(order, "doc_id").limit(documents)
    some = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    field = T.StructField("held", T.ArrayType(T.IntegerType()))
    rows = with_text_columns(some, "text", [field], _held_features, ["doc_id", "quality"]).collect()
    rows.sort(key=lambda r: (r.doc_id, r.held))
    return fit([np.array(r.held, dtype=np.int64) for r in rows], np.array([r.quality for r in rows]))
