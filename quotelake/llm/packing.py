"""Packing documents into as few training sequences as possible.

Documents are tokenised, ended by a separator, and cut only where they are longer than a sequence.
How well pieces fit together depends on their lengths alone, and there are no more lengths than
``capacity``. So Spark counts the pieces of each length, the packing is found for these counts, and
Spark hands the places out: a piece's number among those of its length names its sequence.

The packing has two steps. *Dominance reduction* (Martello and Toth): for a piece there may be a set of
at most two partners that is at least as good as every other set that fits beside it, because each
other set can be swapped for it piece by piece. Such sets are fixed for good, which leaves a
smaller instance; the conditions also hold while pieces remain, so one decision fixes all equal
sets at once. *Best fit* puts the remaining pieces, longest first, where they leave the least room.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.shared import written

CAPACITY = 2048
SEPARATOR = 0
#: How a byte-level vocabulary of this kind cuts texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
Sequences = tuple[int, list[tuple[int, int]]]  # how many alike; in each (length, how many of it)


def _partners(free: int, counts: np.ndarray) -> list[int] | None:
    """Lengths that dominate every other choice for ``free`` places; None if no such set is known."""
    lengths = np.flatnonzero(counts[: free + 1])
    if not len(lengths):
        return []
    largest = int(lengths[-1])
    smallest = np.repeat(lengths[:3], np.minimum(counts[lengths[:3]], 3))
    if largest == free or smallest[:2].sum() > free or len(smallest) < 2:
        return [largest]  # nothing fits better, or nothing fits besides
    if len(smallest) > 2 and smallest[:3].sum() <= free:
        return None
    # At most two more pieces fit. The longest second one for each first one:
    below = np.zeros(free + 1, np.int64)
    below[lengths] = lengths
    below = np.maximum.accumulate(below)
    second = below[free - lengths]
    alone = (second == lengths) & (counts[lengths] < 2)
    second[alone] = below[lengths[alone] - 1]
    sums = np.where(second > 0, lengths + second, 0)
    if largest >= sums.max():
        return [largest]
    other = int(second[-1])
    above = np.repeat(lengths[lengths > other][:2], np.minimum(counts[lengths[lengths > other][:2]], 2))
    if other and (len(above) < 2 or above[:2].sum() > free):
        return [largest, other]  # in every other pair the longer is no longer, nor the shorter
    return None


def _reduced(counts: np.ndarray) -> list[Sequences]:
    """Takes the sets that dominate all others out of ``counts``."""
    capacity, fixed = len(counts) - 1, []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            partners = _partners(capacity - length, counts)
            counts[length] += 1
            if partners is None:
                break
            need = defaultdict(int, {length: 1})
            for p in partners:
                need[p] += 1
            times = min(int(counts[k]) // n for k, n in need.items())
            for k, n in need.items():
                counts[k] -= times * n
            fixed.append((times, list(need.items())))
    return fixed


def _best_fit(counts: np.ndarray) -> list[Sequences]:
    """Best fit of ``counts``, longest first; sequences with the same content are one entry."""
    capacity = len(counts) - 1
    room: dict[int, list[Sequences]] = defaultdict(list)  # by free places
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            free = min((f for f in room if f >= length and room[f]), default=capacity)
            times, content = room[free].pop() if room[free] else (left, [])
            each = free // length
            full = min(times, left // each)
            rest = left - full * each if full < times else 0  # what the last one gets
            for some, copies in ((full, each), (int(rest > 0), rest)):
                if some:
                    room[free - copies * length].append((some, [*content, (length, copies)]))
            if content and times > full + (rest > 0):
                room[free].append((times - full - (rest > 0), content))
            left -= full * each + rest
    return [s for same in room.values() for s in same]


def best_packing(counts: np.ndarray) -> list[Sequences]:
    """Sequences for ``counts[k]`` pieces of each length k; the capacity is the greatest length."""
    left = counts.copy()
    return _reduced(left) + _best_fit(left)


def _places(packing: list[Sequences], capacity: int) -> np.ndarray:
    """Rows of length, first (of its pieces), copies (in each sequence), sequence and offset, in order."""
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, content in packing:
        offset = 0
        for length, copies in content:
            rows.append((length, taken[length], copies, sequence, offset))
            taken[length] += times * copies
            offset += copies * length
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def _cut(vocabulary: bytes, capacity: int, separator: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each text, numbered among those of their length in this task."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    encoder = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).fill_null("").dictionary_encode()
        coded = [np.append(encoder.encode_ordinary(t), separator).astype("<u4") for t in texts.dictionary.to_pylist()]
        ids = [coded[k] for k in texts.indices.to_pylist()]
        size = np.array([len(x) for x in ids], np.int64)
        pieces = -(-size // capacity)
        row = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        end = size[row] - (pieces[row] - 1 - piece) * capacity
        start = np.where(piece > 0, end - capacity, 0)
        length = end - start
        order = np.argsort(length, kind="stable")
        same = np.bincount(length, minlength=capacity + 1)
        place = np.empty(len(row), np.int64)
        place[order] = np.arange(len(row)) - np.repeat(np.cumsum(same) - same, same) + seen[length[order]]
        seen += same
        tokens = pa.array([ids[r][a:b].tobytes() for r, a, b in zip(row, start, end)], pa.binary())
        kept = [c.take(pa.array(row)) for c in batch.columns[:-1]]
        made = [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens, pa.array(np.full(len(row), task, np.int32)), pa.array(place)]
        yield pa.RecordBatch.from_arrays([*kept, *made], names=[*batch.schema.names[:-1], *_PIECE.fieldNames()])


_PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()),
        T.StructField("task", T.IntegerType()),
        T.StructField("place", T.LongType()),
    ]
)


def _placed(places: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a piece's number among those of its length, the last column, by sequence and offset."""
    shift = np.int64(1) << 48
    firsts = places[:, 0] * shift + places[:, 1]
    for batch in batches:
        number = batch.column("number").to_numpy()
        length = batch.column("length").to_numpy()
        _, first, copies, sequence, offset = places[np.searchsorted(firsts, length * shift + number, side="right") - 1].T
        turn = number - first
        made = [pa.array(sequence + turn // copies), pa.array(offset + turn % copies * length)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*batch.schema.names[:-1], "sequence_id", "offset"])


def packed_sequences(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary: bytes,
    keep: list[str],
    text_col: str = "text",
    capacity: int = CAPACITY,
    separator: int = SEPARATOR,
    content: Column | None = None,
) -> DataFrame:
    """Each document's pieces and their places in sequences of at most ``capacity`` tokens.

    Returns the columns ``keep`` and piece (from 0), start (the document's tokens before it), length,
    tokens (little-endian 32-bit numbers), sequence_id and offset. Where less than the tokens is
    needed, ``content`` is an expression of them that takes their place, and only it is shuffled.
    ``vocabulary`` is the content of a file with one base64 token and its rank per line. A null text is empty, and an empty one is its
    separator alone. A document longer than a sequence is cut so that only its first piece can be
    short. Repeated rows are documents of their own. Strings that name special tokens are ordinary text.
    """
    source = docs.select(*keep, F.col(text_col).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *_PIECE.fields])
    pieces = written(spark, source.mapInArrow(partial(_cut, vocabulary, capacity, separator), schema), "pieces")
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("held"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in held.groupBy("length").agg(F.sum("held").alias("n")).collect():  # at most one row per length
        counts[r.length] = r.n
    places = _places(best_packing(counts), capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("length", "task", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    carried = pieces if content is None else pieces.withColumn("tokens", content)
    numbered = carried.join(before, ["length", "task"]).select(
        *keep, "piece", "start", "length", "tokens", (F.col("before") + F.col("place")).alias("number")
    )
    out = T.StructType([*numbered.schema.fields[:-1], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(partial(_placed, places), out)
