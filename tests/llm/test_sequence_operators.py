"""Packing, hard negatives and the manifest against brute force. All inputs are made up for the tests."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import hard_negatives, merkle, packing


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_packing_places_every_piece_once(spark, vocabulary):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rng = np.random.default_rng(1)
    texts = [None, "", "<|endoftext|>", " " * 5_000, "x" * 60_000, *["same text"] * 20]
    texts += ["".join(rng.choice(list("ab  c\né日"), int(n))) for n in rng.integers(1, 200, 200)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, length string").repartition(5)
    got = packing.packed_sequences(spark, docs, vocabulary, ["doc_id"], capacity=100).collect()
    joined, filled = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length <= 100 and r.start == len(joined.setdefault(r.doc_id, []))
        assert r.piece == 0 or r.length == 100
        joined[r.doc_id] += ids
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert joined == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(filled) <= -(-sum(map(len, joined.values())) // 100) + 2
    assert packing.packed_sequences(spark, docs.limit(0), vocabulary, ["doc_id"]).count() == 0


def fewest(lengths, capacity):
    """The fewest sequences by trying all ways."""
    best = len(lengths)

    def place(rest, room):
        nonlocal best
        if len(room) >= best:
            return
        if not rest:
            best = len(room)
            return
        for k, free in enumerate(room):
            if free >= rest[0] and free not in room[:k]:
                place(rest[1:], [*room[:k], free - rest[0], *room[k + 1 :]])
        place(rest[1:], [*room, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_dominating_sets_keep_the_optimum():
    rng = np.random.default_rng(2)
    fixed = 0
    for _ in range(150):
        capacity = int(rng.integers(8, 30))
        lengths = rng.integers(1, capacity + 1, 9)
        left = np.bincount(lengths, minlength=capacity + 1)
        sets = packing._reduced(left)
        fixed += len(sets)
        rest = np.repeat(np.arange(capacity + 1), left).tolist()
        assert sum(n for n, _ in sets) + fewest(rest, capacity) == fewest(lengths.tolist(), capacity)
        counts = np.bincount(lengths, minlength=capacity + 1)
        held = np.zeros_like(counts)
        for times, content in packing.best_packing(counts):
            assert sum(length * copies for length, copies in content) <= capacity
            for length, copies in content:
                held[length] += times * copies
        assert (held == counts).all()
    assert fixed > 100


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_negatives_agree_with_scoring_all_pairs(spark, size):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)), (rng.integers(-9, 9, 4) / 7 * size).tolist()) for i in range(300)]
    rows[20:60] = [(i, 1, rows[20][2]) for i in range(20, 60)]  # many copies
    rows.append((300, 0, rows[0][2][:2]))  # a short one
    odd = [(400, None, rows[0][2]), (500, 1, None), (600, 1, [float("nan")] * 4), (700, 1, [None, 1.0]), (800, 9, [1.0] * 4), (None, 1, rows[0][2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("own"))
    whole = {i: (label, [int(np.floor(x * 256)) for x in v] + [0] * (4 - len(v))) for i, label, v in [*rows, odd[4]]}
    expected = set()
    for a in (i for i in whole if i % 100 == 0):
        score = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == whole[a][0]][:5]:
            fits = [i for i in order if whole[i][0] != whole[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            expected |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:10])}
    got = hard_negatives.hard_negatives(spark, table, F.col("vec_id") % 100 == 0).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50
    assert hard_negatives.hard_negatives(spark, table.limit(0), F.lit(True)).count() == 0


def test_packed_products_are_exact_at_any_width():
    rng = np.random.default_rng(4)
    for most in (3, 300, 2**20, 2**28):
        a, b = (rng.integers(-most, most + 1, (n, 5)) for n in (4, 11))
        exact = a.astype(object) @ b.T.astype(object)
        assert (hard_negatives.Packer(most, 5).scores(a.astype(float), b.astype(float)) == exact).all()


def test_manifest_agrees_with_hashing_the_whole_tree(spark):
    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def fields(row):
        return ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]

    def climb(nodes):
        """The root, and every node's siblings level by level."""
        paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            runs = range(0, len(nodes), 16)
            for k, node in enumerate(nodes):
                start = k - k % 16
                for i in below[k]:
                    paths[i].append((nodes[start:k], nodes[k + 1 : start + 16]))
            below = [sum(below[r : r + 16], []) for r in runs]
            nodes = [digest(*nodes[r : r + 16]) for r in runs]
        return nodes[0], paths

    sources = {"big": 300, None: 17, "": 1, "é": 16, "-": 2, "B": 33}
    sources |= {f"s{k}": 1 for k in range(20)}
    rows = [(i * 3, source, "text" * (i % 3)) for source, n in sources.items() for i in range(n)]
    rows += [(None, "big", None), (5, "B", "twice"), (5, "B", "twice"), (7, "B", "long" * 100_000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("hash", F.lit("own"))
    trees = {}
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[source] = [digest(*fields(r)) for r in own], own
    tops = {s: climb(leaves) for s, (leaves, _) in trees.items()}
    root, crown = climb([top for top, _ in tops.values()])
    expected = []
    for (source, (leaves, own)), above in zip(trees.items(), crown):
        for row, leaf, path in zip(own, leaves, tops[source][1]):
            siblings = "".join(h for left, right in path + above for h in left + right)
            expected.append((row[0], leaf, tops[source][0], root, digest(siblings), root))
    leaf = merkle.leaf_hash(F.col("doc_id"), F.col("source"), F.col("text"))
    made = merkle.manifest(spark, table, "source", "doc_id", leaf, {"doc_id": F.col("doc_id")})
    got = made.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("path")), merkle.folded(F.col("leaf"), F.col("path")))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    wrong = made.select(merkle.folded(F.sha2("leaf", 256), F.col("path")).alias("found"), "root")
    assert wrong.where("found = root").count() == 0
    assert merkle.manifest(spark, table.limit(0), "source", "doc_id", leaf, {"doc_id": F.col("doc_id")}).count() == 0
