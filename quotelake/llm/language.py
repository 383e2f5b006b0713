"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads the UTF-8 bytes forwards, one backwards; together they give every position a
probability per language, and a document's probabilities are the mean over all its positions.
So a text of two languages shows both shares. The network is small and trained here, in numpy,
by backpropagation through time on short pieces of labelled texts.

Texts are read whole, in segments of ``SEGMENT`` bytes that are processed side by side; the
networks start afresh in each, which costs some context at its ends only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.words import blocks, with_text_columns

HIDDEN = 6
SEGMENT = 128
LANES = 1024  # segments side by side: few enough to stay in the cache
TRAIN_DOCUMENTS = 3_000
TRAIN_PIECES = 3
PIECE_CHARACTERS = 64
UNDETERMINED = "und"


@dataclass(frozen=True)
class Direction:
    """One reading direction: what each byte adds to the gates, and what the state adds."""

    by_byte: np.ndarray  # 256 x 3 hidden: update gate, reset gate, candidate
    by_state: np.ndarray  # hidden x 3 hidden
    out: np.ndarray  # hidden x languages


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(side: Direction, text: np.ndarray, real: np.ndarray, steps: list[int], trace: list | None = None) -> np.ndarray:
    """States (time x lane x hidden) along ``steps``; positions that are not ``real`` keep a zero state."""
    hidden = side.by_state.shape[0]
    state = np.zeros((text.shape[1], hidden), np.float32)
    states = np.zeros((len(text), text.shape[1], hidden), np.float32)
    for t in steps:
        given, own = side.by_byte[text[t]], state @ side.by_state
        gates = _sigmoid(given[:, : 2 * hidden] + own[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        candidate = np.tanh(given[:, 2 * hidden :] + reset * own[:, 2 * hidden :])
        if trace is not None:
            trace.append((t, state, update, reset, own[:, 2 * hidden :], candidate))
        state = (state + update * (candidate - state)) * real[t][:, None]
        states[t] = state
    return states


def _position_probabilities(model: LanguageModel, text: np.ndarray, real: np.ndarray) -> np.ndarray:
    times = list(range(len(text)))
    logits = _read(model.forward, text, real, times) @ model.forward.out
    logits += _read(model.backward, text, real, times[::-1]) @ model.backward.out
    logits += model.bias
    odds = np.exp(logits - logits.max(axis=2, keepdims=True))
    return odds / odds.sum(axis=2, keepdims=True)


def _gradients(side: Direction, text: np.ndarray, real: np.ndarray, trace: list, states: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time: gradients of by_byte, by_state and out."""
    hidden = side.by_state.shape[0]
    by_state, later = np.zeros_like(side.by_state), np.zeros_like(states[0])
    given = np.zeros((len(text), text.shape[1], 3 * hidden), np.float32)
    wanted = error @ side.out.T
    for t, before, update, reset, own, candidate in reversed(trace):
        state = (later + wanted[t]) * real[t][:, None]
        into_candidate = state * update * (1 - candidate**2)
        into_gates = [state * (candidate - before) * update * (1 - update), into_candidate * own * reset * (1 - reset)]
        given[t] = np.concatenate([*into_gates, into_candidate], axis=1)
        into_own = np.concatenate([*into_gates, into_candidate * reset], axis=1)
        by_state += before.T @ into_own
        later = state * (1 - update) + into_own @ side.by_state.T
    flat, bytes_ = given.reshape(-1, 3 * hidden), text.ravel()
    by_byte = np.stack([np.bincount(bytes_, flat[:, k], minlength=256) for k in range(3 * hidden)], axis=1)
    out = states.reshape(-1, hidden).T @ error.reshape(-1, error.shape[2])
    return [by_byte, by_state, out]


def fit(pieces: list[str], languages: list[str], steps: int = 120, lanes: int = 256, seed: int = 7) -> LanguageModel:
    """Trains on short pieces of text and their languages by Adam."""
    names = sorted(set(languages))
    if not names:
        raise ValueError("no labelled text to learn languages from")
    label = np.array([names.index(x) for x in languages])
    raw = [p.encode()[: 2 * PIECE_CHARACTERS] for p in pieces]
    length = max(map(len, raw))
    text = np.frombuffer(b"".join(r.ljust(length, b"\0") for r in raw), np.uint8).reshape(-1, length).T
    real = (np.arange(length)[:, None] < np.array([len(r) for r in raw])).astype(np.float32)
    rng = np.random.default_rng(seed)
    shapes = [(256, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, len(names))] * 2 + [(len(names),)]
    values = [(rng.normal(size=s) * (0.3 if len(s) == 2 else 0)).astype(np.float32) for s in shapes]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(raw), lanes)
        model = LanguageModel(names, Direction(*values[:3]), Direction(*values[3:6]), values[6])
        x, mask, times = text[:, chosen], real[:, chosen], list(range(length))
        traces: tuple[list, list] = ([], [])
        ahead = _read(model.forward, x, mask, times, traces[0])
        back = _read(model.backward, x, mask, times[::-1], traces[1])
        logits = ahead @ model.forward.out + back @ model.backward.out + model.bias
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        error = odds / odds.sum(axis=2, keepdims=True)
        error[:, np.arange(lanes), label[chosen]] -= 1
        error *= (mask / mask.sum())[:, :, None]
        slopes = [
            *_gradients(model.forward, x, mask, traces[0], ahead, error),
            *_gradients(model.backward, x, mask, traces[1], back, error),
            error.sum(axis=(0, 1)),
        ]
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= (rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(names, Direction(*values[:3]), Direction(*values[3:6]), values[6])


def probabilities(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probability per text and language over all positions; zeros for empty texts."""
    sizes = np.diff(offsets)
    segments = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), segments)
    place = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
    start = offsets[text] + place * SEGMENT
    count = np.minimum(SEGMENT, offsets[text + 1] - start)
    total = np.zeros((len(sizes), len(model.languages)))
    for low in range(0, len(text), LANES):
        rows = slice(low, low + LANES)
        real = np.arange(SEGMENT)[:, None] < count[rows]
        at = np.minimum(start[rows] + np.arange(SEGMENT)[:, None], len(data) - 1)
        found = _position_probabilities(model, data[at], real.astype(np.float32)) * real[:, :, None]
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(text[rows], found[:, :, k].sum(axis=0), minlength=len(sizes))
    return total / np.maximum(sizes, 1)[:, None]


def _identified(model: LanguageModel, column: pa.Array) -> list[pa.Array]:
    found = [np.zeros((0, len(model.languages)))]
    for _, _, data, offsets in blocks(column):
        found.append(probabilities(model, data, offsets))
    p = np.concatenate(found)
    names = np.array(model.languages, dtype=object)
    shares = [list(zip(model.languages, row)) for row in p.tolist()]
    return [
        pa.array(names[p.argmax(axis=1)], type=pa.string()),
        pa.array(p.max(axis=1)),
        pa.array(shares, type=pa.map_(pa.string(), pa.float64())),
    ]


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Adds lang_pred, score (its probability) and language_shares (probability by language).

    A null text, or one without any letter, is ``und`` with score 0. Ties go to the first name
    in order. Existing columns with the three names are replaced.
    """
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("language_shares", T.MapType(T.StringType(), T.DoubleType())),
    ]
    letters = F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)).alias("__letters")
    columns = docs.columns if keep is None else keep
    made = with_text_columns(docs.select("*", letters), text_col, fields, partial(_identified, model), [*columns, "__letters"])
    known = F.col("__letters") & F.lit(model.languages != [UNDETERMINED])
    return made.withColumns(
        {
            "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(known, F.least("score", F.lit(1.0))).otherwise(0.0),
        }
    ).drop("__letters")


def fit_on_labels(docs: DataFrame, documents: int = TRAIN_DOCUMENTS, pieces: int = TRAIN_PIECES) -> LanguageModel:
    """Trains on ``docs`` (doc_id, text, lang) with a known language.

    The driver gets at most ``pieces`` pieces of 64 characters from each of at most
    ``documents`` documents, chosen, as the places in the text are, by a hash of the ID. A bound on
    the hash, taken from the number of documents, keeps all others from leaving their tasks. Without
    any text to learn from, the model calls every text ``und``.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    count, order = known.count(), F.xxhash64("doc_id")
    if count > 2 * documents:
        known = known.where(order < -(1 << 63) + (2 * documents << 64) // count)
    room = F.greatest(F.length("text") - PIECE_CHARACTERS, F.lit(0)) + 1
    starts = [F.pmod(F.xxhash64("doc_id", F.lit(k)), room).cast("int") + 1 for k in range(pieces)]
    rows = (
        known.where(F.col("text").rlike(r"\p{L}"))
        .select(
            order.alias("order"), "doc_id", "lang",
            F.array(*[F.substring("text", s, F.lit(PIECE_CHARACTERS)) for s in starts]).alias("pieces"),
        )
        .orderBy("order", "doc_id", "pieces").limit(documents).collect()
    )
    if not rows:
        nothing = Direction(np.zeros((256, 3 * HIDDEN), np.float32), np.zeros((HIDDEN, 3 * HIDDEN), np.float32), np.zeros((HIDDEN, 1), np.float32))
        return LanguageModel([UNDETERMINED], nothing, nothing, np.zeros(1, np.float32))
    return fit([p for r in rows for p in r.pieces], [r.lang for r in rows for _ in r.pieces])
