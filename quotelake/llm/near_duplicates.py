"""Near-duplicate documents by BagMinHash signatures of word shingles.

A document is the bag (multiset) of its five-word shingles, and two documents match if their
bags' weighted Jaccard similarity, sum of the smaller counts over sum of the larger, is 0.8 or more.

*Signature.* Every shingle owns Poisson processes of points over its weight axis, cut at 1, 2, 4,
8, ...; a bag that holds it ``c`` times sees the points below weight ``c``. Each point falls on one
of the registers, and a register keeps its earliest point. Two bags agree in a register with a
probability equal to their weighted Jaccard similarity. Few points are ever drawn: those later
than the time by which every register is surely filled are skipped at once.

*Candidates.* Registers are grouped in bands; texts that agree on a whole band share a bucket.
Exact copies are folded first, so a text enters once. Buckets are not expanded into pairs: each
text is compared with the bucket's centre, its most connected text. Texts of one bucket that are
still in different classes then go through an exact search: only those that share one of their
rarest shingles are compared.

*Verification.* A pair counts only if the exact similarity of the two bags reaches the threshold.
Classes are the connected components of the verified links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.components import connected_components
from quotelake.llm.shared import document_key, documents_of, text_key, written
from quotelake.llm.words import blocks, mix, with_text_columns, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_bags(
    data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, by text.

    A text of fewer words than ``size`` has one shingle of all its words.
    """
    _, hashes, counts = words(data, offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = counts[text] - place
    joined = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(size):
        ahead = np.zeros_like(joined)
        ahead[: max(0, len(hashes) - i)] = hashes[i:]
        joined = mix(joined + _STEP + np.where(left > i, ahead, np.uint64(0)))
    full = (left >= size) | (place == 0)
    text, joined = text[full], joined[full]
    order = np.lexsort((joined, text))
    text, joined = text[order], joined[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (joined[1:] != joined[:-1]))[: len(text)])
    return text[first], joined[first], np.diff(np.append(first, len(text)))


def bag_signatures(
    text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, registers: int = BANDS * ROWS
) -> np.ndarray:
    """Earliest point per text and register; infinite for texts without a shingle."""
    earliest = np.full((n_texts, registers), np.inf)
    weight = np.bincount(text, count, minlength=n_texts)
    until = registers * (np.log(registers) + 6) / np.maximum(weight, 1)
    # Level 0 covers weights up to 1, level k those from 2**(k-1) to 2**k.
    levels = 1 + np.ceil(np.log2(count)).astype(np.int64)
    own = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(own)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    all_points = (text[own], mix(shingle[own] + level.astype(np.uint64) * _STEP), low, np.maximum(low, 1.0), count[own])
    open_texts = weight > 0
    while open_texts.any():
        mine = open_texts[all_points[0]]
        owner, seed, low, width, most = (x[mine] for x in all_points)
        time = np.zeros(len(owner))
        while len(owner):
            seed = mix(seed + _STEP)
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / 2.0**53) / width
            early = time < until[owner]
            owner, seed, low, width, most, time = (x[early] for x in (owner, seed, low, width, most, time))
            spot = mix(~seed)
            height = np.ceil(low + width * ((spot >> np.uint64(32)).astype(float) + 1) / 2.0**32)
            seen = height <= most
            register = ((spot & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(earliest, (owner[seen], register[seen]), time[seen])
        open_texts &= np.isinf(earliest).any(axis=1)
        until[open_texts] *= 2
    return earliest


def similarities(left: pa.Array, right: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts in each row; 0 where neither has a word."""
    found = [np.zeros(0)]
    for first, last, data, offsets in blocks(left):
        bags = [shingle_bags(data, offsets, size)]
        other = right.slice(first, last - first)
        for start, _, data, offsets in blocks(other):
            text, shingle, count = shingle_bags(data, offsets, size)
            bags.append((text + start, shingle, count))
        text, shingle, count = (np.concatenate(x) for x in zip(*bags))
        order = np.lexsort((shingle, text))
        text, shingle, count = text[order], shingle[order], count[order]
        both = np.flatnonzero((text[1:] == text[:-1]) & (shingle[1:] == shingle[:-1]))
        shared = np.bincount(text[both], np.minimum(count[both], count[both + 1]), minlength=last - first)
        total = np.bincount(text, count, minlength=last - first) - shared
        found.append(shared / np.maximum(total, 1))
    return np.concatenate(found)


def _with_buckets(docs: DataFrame, bands: int, rows: int, size: int) -> DataFrame:
    """doc_id, key, text's key and its bucket per band (none without a word)."""

    def compute(column: pa.Array) -> list[pa.Array]:
        made: list[list[int]] = []
        for _, _, data, offsets in blocks(column):
            points = bag_signatures(*shingle_bags(data, offsets, size), len(offsets) - 1, bands * rows)
            bits = points.view(np.uint64).reshape(len(points), bands, rows)
            bucket = np.zeros((len(points), bands), dtype=np.uint64)
            for i in range(rows):
                bucket = mix(bucket + _STEP + bits[:, :, i])
            made += [[] if np.isinf(p[0]) else b.tolist() for p, b in zip(points, bucket.view(np.int64))]
        return [pa.array(made, type=pa.list_(pa.int64()))]

    keyed = docs.select(
        "doc_id", "text", document_key(F.col("doc_id"), F.col("text")).alias("key"), text_key(F.col("text")).alias("node")
    )
    field = T.StructField("buckets", T.ArrayType(T.LongType()))
    return with_text_columns(keyed, "text", [field], compute, ["doc_id", "key", "node"])


def _verified(texts: DataFrame, pairs: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar enough."""
    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = similarities(batch.column("left"), batch.column("right"), size) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a binary, b binary")


def _ordered_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x) != F.col(y)).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _classes(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """node and component of every node, also of those without a link."""
    joined = connected_components(spark, links)
    return written(
        spark, nodes.join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "classes"
    )


def _pairs_sharing_rare_shingles(
    spark: SparkSession, texts: DataFrame, classes: DataFrame, similarity: float, size: int
) -> DataFrame:
    """Every pair of texts of different classes that can reach the similarity.

    With all shingles in one order, rarest first, a matching pair shares one among the first
    ``n - similarity * n + 1`` of either text. Edited copies of one text are told apart by just
    these shingles, so large groups fall into small ones.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        made = []
        for _, _, data, offsets in blocks(column):
            text, shingle, count = shingle_bags(data, offsets, size)
            copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            token = mix(np.repeat(shingle, count) + copy.astype(np.uint64) * _STEP).view(np.int64)
            ends = np.cumsum(np.bincount(text, count, minlength=len(offsets) - 1)).astype(np.int64)
            made += [x.tolist() for x in np.split(token, ends[:-1])]
        return [pa.array(made, type=pa.list_(pa.int64()))]

    field = T.StructField("tokens", T.ArrayType(T.LongType()))
    tokens = written(
        spark, with_text_columns(texts, "text", [field], compute, ["node"])
        .select("node", F.size("tokens").alias("n"), F.explode("tokens").alias("token")), "tokens",
    )
    common = tokens.groupBy("token").agg(F.count("*").alias("held"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("held", "token"))
    first = (
        tokens.join(common, "token").withColumn("rank", rank)
        .where((F.col("rank") <= F.col("n") - F.ceil(similarity * F.col("n") - 1e-6) + 1) & (F.col("held") > 1))
        .join(classes, "node").select("token", "node", "n", "component", "held", "rank")
    )
    first = written(spark, first, "prefixes")
    # One edited word makes several shingles with the same holders. The first of them in the
    # common order leads to the same pairs as all of them.
    holders = first.groupBy("token", "held").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")
    )
    leading = holders.groupBy("size", "who").agg(F.min(F.struct("held", "token"))["token"].alias("token"))
    first = first.join(leading.select("token"), "token", "left_semi")
    several = first.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    left = first.join(several.select("token"), "token", "left_semi")
    right = left.select("token", F.col("node").alias("other"), F.col("n").alias("m"), F.col("component").alias("theirs"), F.col("rank").alias("place"))
    near = left.join(right, "token").where(
        (F.col("node") < F.col("other")) & (F.col("component") != F.col("theirs"))
        & (F.least("n", "m") >= similarity * F.greatest("n", "m") - 1e-6)
        # No shingle before the first common one is shared, so the rest must suffice.
        & (F.least(F.col("n") - F.col("rank"), F.col("m") - F.col("place")) + 1
           >= similarity / (1 + similarity) * (F.col("n") + F.col("m")) - 1e-6)
    )
    return written(spark, _ordered_pairs(near, "node", "other"), "pairs")


def near_duplicate_classes(
    spark: SparkSession,
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct (ID, text): doc_id, key, class_id, class_size, first.

    ``class_id`` is the smallest ID in the document's class, ``first`` marks the document that
    has it (ties go to one of them) and ``class_size`` counts the class's documents. Equal texts are one class,
    empty ones too. A text without a word matches only equal texts. Null texts are
    never alike: each is a class of its own. The columns of ``docs`` other than the two
    named play no part. With the default bands a pair at similarity 0.8 is missed with a
    probability of three in a million.
    """
    signed = written(spark, _with_buckets(documents_of(docs, id_col, text_col), bands, rows, shingle_words), "signed")
    entries = (
        signed.where("size(buckets) > 0").groupBy("node").agg(F.first("buckets").alias("buckets"))
        .select("node", F.posexplode("buckets").alias("band", "bucket"))
    )
    sizes = entries.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = entries.join(sizes, ["band", "bucket"])
    reach = crowded.groupBy("node").agg(F.sum("n").alias("reach"))
    members = written(spark, crowded.drop("n").join(reach, "node"), "members")
    some = documents_of(docs, id_col, text_col).select(text_key(F.col("text")).alias("node"), "text")
    texts = written(
        spark, some.join(reach.select("node"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")), "texts"
    )
    texts_in = members.select("node").distinct()
    centre = F.max(F.struct("reach", "node"))["node"]
    stars = members.join(members.groupBy("band", "bucket").agg(centre.alias("centre")), ["band", "bucket"])
    links = written(spark, _verified(texts, _ordered_pairs(stars, "node", "centre"), similarity, shingle_words), "links")
    classes = _classes(spark, texts_in, links)
    # Texts of a bucket that are in different classes by now may match each other.
    apart = (
        members.join(classes, "node").groupBy("band", "bucket")
        .agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    )
    unsure = members.join(apart.select("band", "bucket"), ["band", "bucket"], "left_semi").select("node").distinct()
    pairs = _pairs_sharing_rare_shingles(
        spark, texts.join(unsure, "node", "left_semi"), classes, similarity, shingle_words
    )
    more = written(spark, _verified(texts, pairs, similarity, shingle_words), "links")
    classes = _classes(spark, texts_in, links.union(more))
    placed = signed.select("doc_id", "key", "node").distinct().join(classes, "node", "left").select(
        "doc_id", "key", F.coalesce("component", "node", "key").alias("class")
    )
    first = placed.groupBy("class").agg(
        F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("class_size")
    )
    return placed.join(first, "class").select(
        "doc_id", "key", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("key") == F.col("first.key")).alias("first")
    )
