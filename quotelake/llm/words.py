"""Hashing the words of whole Arrow text columns with numpy, without a Python object per word.

A word is a run of letters, digits and characters beyond ASCII; A to Z count as lower case.
Memory stays near a few bytes per byte of text, whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.arange(256)
IS_WORD = (_BYTE >= 128) | np.isin(_BYTE, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
FOLD = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every bit depends on every other."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``most`` bytes: first row, last row + 1, their bytes and offsets."""
    data, ends = column_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _piece(data: np.ndarray, cuts: np.ndarray, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    flag = IS_WORD[data]
    before, after = np.zeros_like(flag), np.zeros_like(flag)
    before[1:], after[:-1] = flag[:-1], flag[1:]
    before[cuts] = False
    after[cuts[cuts > 0] - 1] = False
    start, stop = np.flatnonzero(flag & ~before), np.flatnonzero(flag & ~after) + 1
    up, down = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(FOLD[data] * up[: len(data)], out=total[1:])
    hashes = np.zeros((len(start), 1 + len(stems)), dtype=np.uint64)
    hashes[:, 0] = mix((total[stop] - total[start]) * down[start])
    for column, size in enumerate(stems, 1):
        long = stop - start >= size
        first = start[long]
        hashes[long, column] = mix((total[first + size] - total[first]) * down[first] + np.uint64(column))
    return start, hashes


def words(
    data: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of every word in the texts, in order, and the number of words per text.

    With ``stems``, hashes has more columns: the hash of a word's first bytes for each of these
    lengths, 0 where the word is shorter.
    """
    width = 1 + len(stems)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros((0, width), np.uint64)], 0
    cuts = np.unique(offsets[:-1])
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and IS_WORD[data[end]]:  # never inside a word
            end += 1
        end = min(end, len(data))
        start, value = _piece(data[at:end], cuts[(cuts >= at) & (cuts < end)] - at, stems)
        starts.append(start + at)
        hashes.append(value)
        at = end
    start = np.concatenate(starts)
    made = np.concatenate(hashes)
    return start, made if stems else made[:, 0], np.diff(np.searchsorted(start, offsets))


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    fields: list[T.StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds columns that ``compute`` makes from each Arrow batch of the text column.

    Columns of ``docs`` with a new column's name are replaced; ``keep`` limits the others.
    """
    new = [f.name for f in fields]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*[docs[c] for c in kept], docs[text_col].alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*kept, *new])

    return source.mapInArrow(run, schema)
