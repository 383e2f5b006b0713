"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search on it.

*Start.* Random hyperplanes cut the vectors into cells of some thousand; within a cell every vector
finds its best partners. Several such cuts give each vector a first list of neighbours.

*Descent.* Neighbours of neighbours are likely neighbours. In each round every vector brings its
neighbours, and those that list it, together by a join; they are compared with each other, and
lists that find better partners take them.

*Search.* A query starts from its own place in the graph and keeps the best ``beam`` vectors found.
It expands those not expanded yet into their neighbours until none is left. Vectors travel in one
byte per component up to here; the beam is then scored again, exactly and in double precision.

*Recall.* The more vectors there are, the more a narrow beam misses. For some of the queries the true
neighbours are found by comparing them with every vector. If the search missed too many of these, an
exact check follows: blocks of queries meet blocks of vectors, and every vector comes in that scores
at least as high as the last neighbour found so far. The search makes this check cheap: few vectors
pass its bounds. The check then costs less than a beam that is wide enough.

Equal vectors are one node, so a vector that occurs very often costs no more than any other. All
lists have a fixed length; a list travels and is merged as one row. Only the queries that measure
recall are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.shared import written

NEIGHBOURS = 32
ROUNDS = 2
CUTS = 16
CELL = 1600
PARTNERS = 12  # that a vector takes from each cell
OFFERS = 8  # that it takes from each neighbourhood
BEAM = 40
RECALL = 0.93
SAMPLE = 200  # queries that measure recall, about
BLOCK = 256
ASKED = 16384  # queries that an exact check compares at a time
CHECKED = 32768  # with so many vectors
_LISTS = "node bigint, others array<bigint>, scores array<float>"


def _packed(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components as whole numbers up to 127, and the scale of each vector."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale.astype(np.float32)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pack(cuts: int, bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node, its packed vector and scale, and its cell in each cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector"))
        packed, scale = _packed(vectors)
        planes = np.random.default_rng(5).normal(size=(vectors.shape[1], cuts, bits))
        side = np.einsum("nd,dcb->ncb", vectors, planes) > 0
        cells = (side @ (1 << np.arange(bits, dtype=np.int64))) * cuts + np.arange(cuts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array([p.tobytes() for p in packed], pa.binary()), pa.array(scale), pa.array(cells.tolist(), pa.list_(pa.int64()))],
            names=["node", "packed", "scale", "cells"],
        )


def _best_partners(
    nodes: np.ndarray, packed: list[bytes], scale: np.ndarray, worst: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each member of a group its ``most`` best partners that beat its worst neighbour."""
    take = min(most, len(nodes) - 1)
    if take < 1:
        return nodes[:0], nodes[:0], worst[:0]
    components = np.frombuffer(b"".join(packed), np.int8).reshape(len(nodes), -1).astype(np.float32)
    found = []
    for start in range(0, len(nodes), BLOCK):
        own = slice(start, start + BLOCK)
        scores = (components[own] @ components.T) * (scale[own, None] * scale)
        scores[nodes[own, None] == nodes] = -np.inf
        best = np.argpartition(-scores, take - 1, axis=1)[:, :take]
        values = np.take_along_axis(scores, best, axis=1)
        row, column = np.nonzero(values > worst[own, None])
        found.append((nodes[own][row], nodes[best[row, column]], values[row, column]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _as_lists(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    """One row for each run of equal nodes."""
    starts = np.flatnonzero(np.diff(node, prepend=node[:1] - 1)) if len(node) else np.zeros(0, np.int64)
    ends = pa.array(np.append(starts, len(node)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (other, score.astype(np.float32))]
    return pa.RecordBatch.from_arrays([pa.array(node[starts]), *lists], names=["node", "others", "scores"])


def _compared(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the members of each row's group: lists of node, packed, scale and worst."""
    for batch in batches:
        ends = batch.column("members").offsets.to_numpy()
        members = batch.column("members").values
        nodes, scale, worst = (members.field(k).to_numpy(zero_copy_only=False) for k in ("node", "scale", "worst"))
        packed = members.field("packed").to_pylist()
        found = [_best_partners(nodes[a:b], packed[a:b], scale[a:b], worst[a:b], most) for a, b in zip(ends, ends[1:]) if b > a]
        if found:
            yield _as_lists(*(np.concatenate(x) for x in zip(*found)))


def _merged(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best ``most`` different partners in each row's lists, best first."""
    for batch in batches:
        lists = batch.column("lists")
        others, scores = (lists.values.field(k) for k in ("others", "scores"))
        rows = np.repeat(np.arange(len(lists)), np.diff(others.offsets.to_numpy()[lists.offsets.to_numpy()]))
        other, score = others.flatten().to_numpy(), scores.flatten().to_numpy()
        order = np.lexsort((other, rows))
        rows, other, score = rows[order], other[order], score[order]
        once = np.append(True, (rows[1:] != rows[:-1]) | (other[1:] != other[:-1]))[: len(rows)]
        rows, other, score = rows[once], other[once], score[once]
        order = np.lexsort((-score, rows))
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order = order[rank < most]
        yield _as_lists(batch.column("node").to_numpy()[rows[order]], other[order], score[order])


def _best_lists(lists: DataFrame, most: int) -> DataFrame:
    """One list per node, of its best ``most`` different partners."""
    every = lists.groupBy("node").agg(F.collect_list(F.struct("others", "scores")).alias("lists"))
    return every.mapInArrow(partial(_merged, most), _LISTS)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def packed_nodes(spark: SparkSession, nodes: DataFrame, count: int) -> DataFrame:
    """Distinct ``nodes`` (node, vector) in one byte per component, with the cells they lie in."""
    bits = max(0, int(np.ceil(np.log2(max(1, count) / CELL))))
    columns = "node bigint, packed binary, scale float, cells array<bigint>"
    return written(spark, nodes.mapInArrow(partial(_pack, CUTS, bits), columns), "packed")


def neighbour_graph(spark: SparkSession, packed: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """The graph of packed nodes: node, others and their scores, best first; ``neighbours`` per node."""
    member = F.struct("node", "packed", "scale", "worst")
    placed = packed.select("node", "packed", "scale", F.lit(float("-inf")).cast("float").alias("worst"), F.explode("cells").alias("cell"))
    crowds = placed.groupBy("cell").agg(F.count("*").alias("n"))  # crowded cells are split at random
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / (2 * CELL)))
    cells = placed.join(crowds, "cell").groupBy("cell", part.alias("part")).agg(F.collect_list(member).alias("members"))
    graph = written(spark, _best_lists(cells.select("members").mapInArrow(partial(_compared, PARTNERS), _LISTS), neighbours), "graph")
    for _ in range(rounds):
        last = F.when(F.size("scores") >= neighbours, F.element_at("scores", -1))
        known = packed.drop("cells").join(graph, "node", "left").select(
            "node", "packed", "scale", F.coalesce(last, F.lit(float("-inf"))).cast("float").alias("worst")
        )
        edges = graph.select("node", F.explode(F.arrays_zip("others", "scores")).alias("x")).select(F.col("x.others").alias("other"), "node", "x.scores")
        order = Window.partitionBy("other").orderBy(F.desc("scores"), "node")
        back = edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours // 2)
        listing = back.groupBy(F.col("other").alias("node")).agg(F.collect_list("node").alias("back"))
        around = [F.coalesce(c, F.array().cast("array<bigint>")) for c in ("others", "back")]
        near = packed.select("node").join(graph, "node", "left").join(listing, "node", "left").select(
            F.col("node").alias("centre"), F.explode(F.array_distinct(F.concat(F.array("node"), *around))).alias("node")
        )
        groups = near.join(known, "node").groupBy("centre").agg(F.collect_list(member).alias("members"))
        offers = groups.select("members").mapInArrow(partial(_compared, OFFERS), _LISTS)
        graph = written(spark, _best_lists(graph.union(offers), neighbours), "graph")
    return graph


def _product(x: str, y: str) -> Column:
    pairs = F.zip_with(x, y, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p)


def _best_scores(queries: np.ndarray, wanted: np.ndarray, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``most`` best scores of each query among a batch's vectors."""
    for batch in batches:
        if not batch.num_rows:
            continue
        scores = wanted @ _matrix(batch.column("vector")).T
        take = min(most, batch.num_rows)
        best = -np.partition(-scores, take - 1, axis=1)[:, :take]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, take)), pa.array(best.ravel())], names=["query", "score"])


def _true_bounds(spark: SparkSession, nodes: DataFrame, own: DataFrame, most: int) -> DataFrame:
    """For some of the queries: query, the score of its true neighbour number ``most``, and how many there are."""
    every = max(1, own.count() // SAMPLE)
    sample = own.where(F.pmod(F.xxhash64("query"), F.lit(every)) == 0).join(nodes, F.col("query") == F.col("node")).collect()
    if not sample:
        return spark.createDataFrame([], "query bigint, least double, n bigint")
    queries, wanted = np.array([r.query for r in sample], np.int64), np.array([r.vector for r in sample], np.float64)
    scores = nodes.select("vector").mapInArrow(partial(_best_scores, queries, wanted, most), "query bigint, score double")
    best = scores.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    return written(spark, best.where(F.col("rank") <= most).groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n")), "bounds")


def _recall(found: DataFrame, bounds: DataFrame) -> float:
    """The share of the sampled queries' true neighbours that the search has found; 1 without queries."""
    close = F.col("score") >= F.col("least") - 1e-9 * F.abs("least")  # sums may differ in their last digits
    hits = found.join(F.broadcast(bounds), "query").groupBy("query", "n").agg(F.count_if(close).alias("hits"))
    share = hits.agg(F.sum(F.least("hits", "n")) / F.sum("n")).first()[0]
    return 1.0 if share is None else share


def _pair_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int8).reshape(batch.num_rows, -1) for c in ("packed", "wanted"))
        scores = np.einsum("nd,nd->n", a.astype(np.float32), b.astype(np.float32)) * batch.column("scale").to_numpy()
        yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("node"), pa.array(scores)], names=["query", "node", "score"])


def _searched(spark: SparkSession, held: DataFrame, fresh: DataFrame, packed: DataFrame, beam: int) -> DataFrame:
    """The best ``beam`` nodes of each query among those ``held`` and the ``fresh`` ones (query, node), which are open."""
    vectors = packed.select("node", "packed", "scale")
    wanted = packed.select(F.col("node").alias("query"), F.col("packed").alias("wanted"), F.col("scale").alias("size"))
    pairs = fresh.distinct().join(held, ["query", "node"], "left_anti").join(vectors, "node").join(wanted, "query")
    scored = pairs.select("query", "node", "packed", "wanted", (F.col("scale") * F.col("size")).alias("scale"))
    new = scored.mapInArrow(_pair_scores, "query bigint, node bigint, score float").withColumn("open", F.lit(True))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    return written(spark, held.union(new).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= beam).drop("rank"), "beam")


def _above(most: int, key: tuple, vectors: pa.Table, asked: pa.Table) -> pa.Table:
    """Pairs of a query and a vector that scores at least as high as the query's bound."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(vectors) and len(asked):
        nodes, queries = vectors.column("node").to_numpy(), asked.column("query").to_numpy()
        table, wanted = (_matrix(t.column(c).combine_chunks()) for t, c in ((vectors, "vector"), (asked, "wanted")))
        slack = 1e-12 * np.linalg.norm(wanted, axis=1) * np.linalg.norm(table, axis=1).max()
        least = asked.column("least").to_numpy() - slack
        for start in range(0, len(queries), BLOCK):
            own = slice(start, start + BLOCK)
            scores = wanted[own] @ table.T
            high = scores >= least[own, None]
            for i in np.flatnonzero(high.sum(axis=1) > most):  # more than can be wanted from here
                high[i] &= scores[i] >= np.partition(scores[i], -most)[-most] - slack[start + i]
            row, column = np.nonzero(high)
            found.append((queries[own][row], nodes[column]))
    return pa.table([np.concatenate(x) for x in zip(*found)], names=["query", "node"])


def _checked(nodes: DataFrame, count: int, ends: DataFrame, asked: int, found: DataFrame, most: int) -> DataFrame:
    """All pairs (query, node) among which the ``most`` nearest of each query are, given those found so far."""
    slices, blocks = -(-count // CHECKED), -(-asked // ASKED)
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    bounds = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == most).select("query", F.col("score").alias("least"))
    part, block = F.pmod(F.xxhash64("node"), F.lit(slices)), F.pmod(F.xxhash64("query"), F.lit(blocks))
    vectors = nodes.select("node", "vector", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    wanted = ends.join(bounds, "query", "left").select(
        "query", "wanted", F.coalesce("least", F.lit(float("-inf"))).alias("least"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("part"), block.alias("block"),
    )
    keys = [F.col("part").cast("int"), F.col("block").cast("int")]
    return vectors.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(partial(_above, most), "query bigint, node bigint")


def search(
    spark: SparkSession, nodes: DataFrame, own: DataFrame, top: int, beam: int = BEAM, recall: float = RECALL
) -> DataFrame:
    """Likely nearest ``nodes`` (node, vector) of the nodes in ``own`` (query): query, node and exact score.

    Each query gets at least its ``top`` nearest found, itself included.
    """
    count = nodes.count()
    packed = packed_nodes(spark, nodes, count)
    graph = neighbour_graph(spark, packed).select("node", "others")
    bounds = _true_bounds(spark, nodes, own, top)
    beam = max(beam, top)
    held = spark.createDataFrame([], "query bigint, node bigint, score float, open boolean")
    fresh = own.select("query", F.col("query").alias("node"))
    while True:
        held = _searched(spark, held, fresh, packed, beam)
        ahead = held.where("open")
        if ahead.isEmpty():
            break
        fresh = ahead.join(graph, "node").select("query", F.explode("others").alias("node"))
        held = held.withColumn("open", F.lit(False))
    ends = own.join(nodes.select(F.col("node").alias("query"), F.col("vector").alias("wanted")), "query")

    def scored(pairs: DataFrame) -> DataFrame:
        exact = pairs.join(nodes, "node").join(ends, "query").select("query", "node", _product("vector", "wanted").alias("score"))
        return written(spark, exact, "found")

    found = scored(held.select("query", "node"))
    if _recall(found, bounds) >= recall:
        return found
    return scored(_checked(nodes, count, ends, own.count(), found, top))


def nearest(
    spark: SparkSession, vectors: DataFrame, queries: DataFrame, top: int = 20, beam: int = BEAM, recall: float = RECALL
) -> DataFrame:
    """The ``top`` nearest rows of ``vectors`` (vec_id, embedding) for each ID in ``queries`` (vec_id).

    Returns query_id, rank (from 1), vec_id and score, the exact inner product. A row is never its
    own neighbour, ties go to the smaller ID. Vectors that are null, zero, or hold null or
    non-finite components take no part, also as queries; an empty table gives no row. IDs are
    expected to be unique. ``beam`` is the width of the search. If it finds less than ``recall`` of the
    true neighbours of a sample of the queries, an exact check adds all that it missed; with a ``recall``
    above 1 it always follows.
    """
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    nodes = written(
        spark, good.groupBy("embedding").agg(F.min("vec_id").alias("node")).select("node", F.col("embedding").alias("vector")), "nodes"
    )
    owned = written(spark, good.join(nodes.withColumnRenamed("vector", "embedding"), "embedding").select("vec_id", "node"), "owners")
    asked = written(spark, owned.join(queries.select("vec_id").distinct(), "vec_id"), "queries")
    found = search(spark, nodes, asked.select(F.col("node").alias("query")).distinct(), top + 1, beam, recall)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    shortlist = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top + 1).drop("rank")
    by_id = Window.partitionBy("node").orderBy("vec_id")  # of equal vectors the smallest IDs suffice
    copies = owned.withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= top + 1).drop("rank")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shortlist.join(copies, "node")
        .join(asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )
