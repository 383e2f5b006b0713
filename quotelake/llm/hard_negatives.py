"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products of whole numbers, and exact. They are computed by *Kronecker packing*: a
bias makes the components of several candidates non-negative, and these are set side by side as
fields of one wide integer. One multiplication per component of an anchor then serves all of them;
fields are so wide that sums cannot run over, and the exact scores are read out of the fields.

The anchors go through in blocks of a fixed size. For each block every task scores its rows of the
table and keeps a short list per anchor, so nothing grows with the table but the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.shared import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
SHARE = (30, 90)  # a negative's score in percent of the positive's
ANCHORS = 2048  # in a block
ROWS = 1024  # scored at a time
WORD_BITS = 62
NOTHING = np.iinfo(np.int64).min
_FOUND = "anchor bigint, slot int, vec_id bigint, score bigint"


def _whole(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors are filled up with zeros."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


class Packer:
    """Exact inner products of whole numbers whose size is at most ``most``."""

    def __init__(self, most: float, width: int):
        self.bias, self.width = int(most), width
        self.bits = (width * (2 * self.bias) ** 2).bit_length() + 1
        self.fields = max(1, WORD_BITS // self.bits)
        self.kind = np.int64 if self.bits <= WORD_BITS else object  # Python's integers have any width

    def _biased(self, whole: np.ndarray) -> np.ndarray:
        if self.kind is object:
            return np.frompyfunc(int, 1, 1)(whole) + self.bias
        return whole.astype(np.int64) + self.bias

    def scores(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """A score per anchor and row; beyond 64 bits it is the nearest number that fits."""
        a, b = self._biased(anchors), self._biased(rows)
        filled = np.concatenate([b, np.zeros((-len(b) % self.fields, self.width), self.kind)])
        words = filled[:: self.fields].copy()
        for k in range(1, self.fields):
            words += filled[k :: self.fields] << (k * self.bits)
        products = a @ words.T
        mask = (1 << self.bits) - 1
        found = np.stack([(products >> (k * self.bits)) & mask for k in range(self.fields)], axis=2)
        found = found.reshape(len(a), -1)[:, : len(b)]
        exact = found - self.bias * (a.sum(axis=1)[:, None] + b.sum(axis=1)) + self.width * self.bias**2
        return exact if self.kind is np.int64 else np.clip(exact, NOTHING + 1, -NOTHING - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each line and their IDs; of equal scores those with the smallest IDs."""
    bound = np.partition(scores, -most, axis=1)[:, -most, None]
    above, equal = scores > bound, scores == bound
    order = np.argsort(np.where(equal, ids, np.iinfo(np.int64).max), axis=1, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(scores.shape[1])[None], axis=1)
    chosen = above | (equal & (rank < most - above.sum(axis=1)[:, None]))
    return scores[chosen].reshape(-1, most), ids[chosen].reshape(-1, most)


def _scan(
    packer: Packer,
    scale: int,
    anchors: np.ndarray,
    most: int,
    slots: list[Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each anchor and slot the ``most`` best of this task's rows that the slot admits."""
    scores = np.full((len(slots), len(anchors), most), NOTHING)
    ids = np.zeros_like(scores)
    for batch in batches:
        whole, own = _whole(batch.column("embedding"), packer.width, scale), batch.column("vec_id").to_numpy()
        label = batch.column("label").to_numpy()
        for low in range(0, len(own), ROWS):
            rows = slice(low, low + ROWS)
            found = packer.scores(anchors, whole[rows])
            for k, admits in enumerate(slots):
                open_ = admits(own[rows], label[rows], found) & (found >= scores[k].min(axis=1)[:, None])
                some = open_.any(axis=0)
                if some.any():
                    new = np.where(open_[:, some], found[:, some], NOTHING)
                    every = np.broadcast_to(own[rows][some], new.shape)
                    scores[k], ids[k] = _best(np.hstack([scores[k], new]), np.hstack([ids[k], every]), most)
    slot, anchor, place = np.nonzero(scores > NOTHING)
    yield pa.RecordBatch.from_arrays(
        [pa.array(anchor), pa.array(slot.astype(np.int32)), pa.array(ids[slot, anchor, place]), pa.array(scores[slot, anchor, place])],
        names=["anchor", "slot", "vec_id", "score"],
    )


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _same_label(anchor_ids: np.ndarray, labels: np.ndarray, own: np.ndarray, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return (labels[:, None] == label) & (anchor_ids[:, None] != own)


def _within(labels: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return (labels[:, None] != label) & (scores >= low[:, None]) & (scores <= high[:, None])


def usable(vector: Column) -> Column:
    """Whether a vector can take part: neither null nor with a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    share: tuple[int, int] = SHARE,
    scale: int = SCALE,
) -> DataFrame:
    """Negatives for the rows of ``vectors`` (vec_id, label, embedding) that fulfil ``anchors``.

    A score is the inner product of components times ``scale``, rounded down. An anchor's positives are
    its ``positives`` best rows of the same label. For each of them the ``negatives`` best rows of other
    labels are returned whose score lies within ``share`` percent of the positive's: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score. Ties go to the smaller ID. Rows
    with a null ID or label, or a vector that is not ``usable``, take no part. Shorter vectors are
    filled up with zeros. An anchor without positives, or an empty table, gives no rows.
    """
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    good = good.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), anchors.alias("asked"))
    size, most, asked = good.agg(
        F.max(F.size("embedding")), F.max(F.array_max(F.transform("embedding", F.abs))), F.count_if("asked")
    ).first()
    packer = Packer(np.ceil((most or 0.0) * scale), max(size or 0, 1))
    blocks = max(1, -(-asked // ANCHORS))
    result = None
    for block in range(blocks):
        rows = good.where(F.col("asked") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow().combine_chunks()
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        wanted = _whole(rows.column("embedding").combine_chunks(), packer.width, scale) if len(ids) else np.zeros((0, packer.width))
        alike = partial(_scan, packer, scale, wanted, positives, [partial(_same_label, ids, labels)])
        best = _ranked(good.drop("asked").mapInArrow(alike, _FOUND), positives).toPandas()  # a few rows per anchor of the block
        target = np.full((positives, len(ids)), NOTHING)
        target[best["rank"] - 1, best["anchor"]] = best["score"]
        low, high = (np.full(target.shape, v) for v in (1, 0))
        for k, a in zip(*np.nonzero(target > NOTHING)):
            score = int(target[k, a])
            low[k, a], high[k, a] = -(-score * share[0] // 100), score * share[1] // 100
        apart = partial(_scan, packer, scale, wanted, negatives, [partial(_within, labels, low[k], high[k]) for k in range(positives)])
        known = spark.createDataFrame(
            [(int(r.anchor), int(r.rank) - 1, int(ids[r.anchor]), int(r.vec_id), int(r.score)) for r in best.itertuples()],
            "anchor bigint, slot int, anchor_id bigint, positive_id bigint, positive_score bigint",
        )
        found = _ranked(good.drop("asked").mapInArrow(apart, _FOUND), negatives).join(F.broadcast(known), ["anchor", "slot"])
        made = written(
            spark,
            found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
            "negatives",
        )
        result = made if result is None else result.union(made)
    return result
