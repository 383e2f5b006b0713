"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is first rewritten as the model's pieces see it (spaces become U+2581, one in front) and
cut before every run of spaces: no piece holds a space after another character, so merges never
cross a cut. Each distinct part is then encoded once for many texts, all new parts together:

1. Flat arrays hold one number per symbol (a character at first) and its part. Parts are also cut
   between characters that stand together in no piece, which keeps long texts without spaces short.
2. A round takes the smallest rank of each part among the pieces that neighbouring pairs make;
   these are looked up once, and again only beside a merge.
3. The leftmost pairs of that rank merge at once. Where a merged piece could at once join
   into a better ranked one, only pairs merge that have no other one to the left within the reach
   of two pieces, so the result is exactly that of merging one best pair at a time.
4. The arrays are compacted, and the rounds end when no pair is left.

Characters without a piece become their UTF-8 bytes' pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotelake.llm.words import blocks, with_text_columns

SPACE = "▁"
RUNS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
BLOCK_BYTES = 4 << 20  # texts encoded together
KNOWN_IDS = 1 << 20  # with more, the parts known so far are forgotten
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass(frozen=True)
class PieceModel:
    """The pieces by ID, the pairs that merge, and how a text is prepared."""

    pieces: list[str]
    kinds: np.ndarray
    pairs: np.ndarray  # left ID * 2**32 + right ID, ascending
    merged: np.ndarray  # ID of the merged piece of each pair
    rank: np.ndarray  # by ID; smaller merges first
    careful: np.ndarray  # by ID: whether the piece may at once join into a better ranked one
    byte_ids: np.ndarray
    characters: np.ndarray  # IDs of one-character pieces by code point, -1 - code point without one
    together: np.ndarray  # characters side by side in some piece, first * 2**32 + second, ascending
    reach: int  # two merges this many symbols apart can't end in pieces that touch
    surfaces: list[bytes]  # what each ID decodes to
    prefix: bool


def load_model(content: bytes) -> PieceModel:
    """Reads a SentencePiece BPE model that keeps texts as they are and has byte pieces.

    Raises ValueError for models with another algorithm, with text normalisation, or with
    user-defined pieces, which need other rules.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(content)
    rules = proto.normalizer_spec
    kinds = np.array([p.type for p in proto.pieces])
    if (
        proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
        or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix
        or not proto.trainer_spec.byte_fallback or np.isin(kinds, [USER, UNUSED]).any()
    ):
        raise ValueError("only plain BPE models with byte pieces and without normalisation are supported")
    pieces = [p.piece for p in proto.pieces]
    ids = {p: i for i, p in enumerate(pieces) if kinds[i] == NORMAL}
    if any(SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError("a piece holds a space after another character")
    # Pieces may also be built from single characters that have no piece of their own.
    symbols = dict(ids)
    for c in sorted({c for p in ids for c in p} - ids.keys()):
        symbols[c] = len(pieces) + len(symbols) - len(ids)
    scores = np.array([p.score for p in proto.pieces])
    order = np.unique(-scores, return_inverse=True)[1]
    made = [
        (symbols[p[:k]] << 32 | symbols[p[k:]], i)
        for p, i in ids.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
    ]
    pairs, merged = (np.array(x, dtype=np.int64) for x in zip(*sorted(made)))
    careful = np.zeros(len(pieces) + len(symbols), dtype=bool)
    for side in (pairs >> 32, pairs & 0xFFFFFFFF):
        known = side < len(pieces)
        better = np.zeros(len(pairs), dtype=bool)
        better[known] = order[merged[known]] <= order[side[known]]
        careful[side[better]] = True
    byte_ids = np.array([pieces.index(f"<0x{b:02X}>") for b in range(256)])
    characters = -1 - np.arange(0x110000, dtype=np.int32)
    for p, i in ids.items():
        if len(p) == 1:
            characters[ord(p)] = i
    together = np.array(sorted({ord(a) << 32 | ord(b) for p in ids for a, b in zip(p, p[1:])}), dtype=np.int64)
    surfaces = [p.encode() for p in pieces]
    for i in np.flatnonzero(kinds != NORMAL).tolist():
        surfaces[i] = proto.trainer_spec.unk_surface.encode() if kinds[i] == UNKNOWN else b""
    for b, i in enumerate(byte_ids.tolist()):
        surfaces[i] = bytes([b])
    return PieceModel(pieces, kinds, pairs, merged, order, careful, byte_ids, characters, together, 2 * max(map(len, ids)), surfaces, rules.add_dummy_prefix)


def _parts(model: PieceModel, text: str) -> list[str]:
    """The text as pieces see it, cut before each run of spaces."""
    if not text:
        return []
    text = text.replace(" ", SPACE)
    if model.prefix:
        text = SPACE + text
    if SPACE * 2 in text:
        return RUNS.findall(text)
    parts = text.replace(SPACE, " " + SPACE).split(" ")  # no other plain space is left
    return parts if parts[0] else parts[1:]


def _merged(model: PieceModel, left: np.ndarray, right: np.ndarray, near: np.ndarray) -> np.ndarray:
    """ID of the piece that each two symbols make, -1 where they make none or are not ``near``."""
    made = np.full(len(left), -1, dtype=np.int64)
    open_ = np.flatnonzero(near & (left >= 0) & (right >= 0))
    key = left[open_] << 32 | right[open_]
    at = np.minimum(np.searchsorted(model.pairs, key), len(model.pairs) - 1)
    made[open_] = np.where(model.pairs[at] == key, model.merged[at], -1)
    return made


def encode_parts(model: PieceModel, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """IDs of all parts one after another, and the number of IDs of each part."""
    text = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    whole = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    symbol = model.characters[text].astype(np.int64)
    beside = text[:-1].astype(np.int64) << 32 | text[1:]
    at = np.minimum(np.searchsorted(model.together, beside), len(model.together) - 1)
    apart = (model.together[at] != beside) | (whole[:-1] != whole[1:])
    part = np.append(0, np.cumsum(apart))[: len(text)]
    begins = np.flatnonzero(np.append(True, apart))[: len(text)]
    after = np.append(_merged(model, symbol[:-1], symbol[1:], ~apart), -1)[: len(text)]  # made with the next symbol
    while True:
        pair = np.flatnonzero(after >= 0)
        if not len(pair):
            break
        made = after[pair]
        owner, rank = part[pair], model.rank[made]
        start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        size = np.diff(np.append(start, len(owner)))
        best = rank == np.repeat(np.minimum.reduceat(rank, start), size)
        pair, made, owner = pair[best], made[best], owner[best]
        first = np.append(True, owner[1:] != owner[:-1])
        alone = np.logical_or.reduceat(model.careful[made], np.flatnonzero(first))
        far = np.append(True, np.diff(pair) > model.reach)
        keep = first | far | ~alone[np.cumsum(first) - 1]
        pair, made = pair[keep], made[keep]
        # Of overlapping pairs (a a a) every second one merges, from the left.
        run = np.flatnonzero(np.append(True, np.diff(pair) != 1))
        even = (np.arange(len(pair)) - np.repeat(run, np.diff(np.append(run, len(pair))))) % 2 == 0
        pair, made = pair[even], made[even]
        symbol[pair] = made
        stays = np.ones(len(symbol), dtype=bool)
        stays[pair + 1] = False
        symbol, part, after = symbol[stays], part[stays], after[stays]
        # Only pairs with a new symbol can make another piece than before.
        pair -= np.arange(len(pair))
        new = np.concatenate([pair[pair > 0] - 1, pair])
        after[new] = -1
        new = new[new < len(symbol) - 1]
        after[new] = _merged(model, symbol[new], symbol[new + 1], part[new] == part[new + 1])
    part = whole[begins][part]
    unknown = np.flatnonzero(symbol < 0)
    if len(unknown):
        own = [model.byte_ids[list(chr(-1 - c).encode("utf-8", "surrogatepass"))] for c in symbol[unknown].tolist()]
        sizes = np.ones(len(symbol), dtype=np.int64)
        sizes[unknown] = [len(x) for x in own]
        part, symbol = np.repeat(part, sizes), np.repeat(symbol, sizes)
        symbol[symbol < 0] = np.concatenate(own)
    return symbol, np.bincount(part, minlength=len(parts))


class KnownParts:
    """The parts encoded so far and their IDs, so that a word is encoded once and not in every block."""

    def __init__(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__  # a new part gets the next number
        self.ids = self.sizes = np.zeros(0, dtype=np.int64)


def encode(model: PieceModel, texts: list[str], known: KnownParts | None = None) -> list[np.ndarray]:
    """The IDs of each text; every distinct part that is not ``known`` is encoded once, and known then."""
    known = known or KnownParts()
    before = len(known.number)
    lists = [list(map(known.number.__getitem__, _parts(model, t))) for t in texts]
    ids, sizes = encode_parts(model, list(islice(known.number, before, None)))
    known.ids, known.sizes = np.append(known.ids, ids), np.append(known.sizes, sizes)
    ids, sizes, ends = known.ids, known.sizes, np.cumsum(known.sizes)
    out = []
    for parts in lists:
        own = np.array(parts, dtype=np.int64)
        n = sizes[own]
        out.append(ids[np.repeat(ends[own] - np.cumsum(n), n) + np.arange(n.sum())])
    return out


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text of the IDs; bytes that are no UTF-8 become U+FFFD, one for each byte."""
    data = b"".join(map(model.surfaces.__getitem__, ids.tolist()))
    text = data.decode("utf-8", "replace").replace(SPACE, " ")
    return text[1:] if model.prefix and text.startswith(" ") else text


def with_tokens(
    docs: DataFrame, model: PieceModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Adds ``tokens``, the IDs of the whole text, and ``decoded``, the text they stand for.

    Null and empty texts have no tokens and decode to an empty text. Existing columns with
    these two names are replaced.
    """
    fields = [T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return with_text_columns(docs, text_col, fields, partial(_encoded, model), keep)


def _encoded(model: PieceModel, column: pa.Array) -> list[pa.Array]:
    ids, decoded, known = [], [], KnownParts()
    for first, last, _, _ in blocks(column, BLOCK_BYTES):
        if len(known.ids) > KNOWN_IDS:
            known = KnownParts()
        texts = [t or "" for t in column.slice(first, last - first).to_pylist()]
        for own in encode(model, texts, known):
            ids.append(own.astype(np.int32))
            decoded.append(decode(model, own))
    return [pa.array(ids, type=pa.list_(pa.int32())), pa.array(decoded, type=pa.string())]
