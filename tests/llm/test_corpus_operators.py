"""Operators that compare texts with each other. All texts here are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import components, decontaminate, license_scan, line_dedup, near_duplicates, neighbours

SCHEMA = "doc_id bigint, text string, key string, line string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))


def test_later_copies_of_long_passages_are_cut(spark):
    rng = np.random.default_rng(1)
    long, a, b, short = sentence(rng, 45), sentence(rng, 22), sentence(rng, 22), sentence(rng, 5)
    rows = [
        (1, f"{sentence(rng, 9)}\n{long}\n{short}"),
        (2, f"{short}\n{long}\nown ending"),  # one long line
        (3, f"{a}\n\n{b}"),
        (4, f"head\n{a}\n{b}\ntail"),  # two lines that are long together, a blank between them or not
        (5, f"{a}\nalone"),  # half of a passage stays
        (6, None), (7, ""), (8, f"{long}\n{long}"), (9, "x y"), (9, "x y"), (None, long),
    ]
    got = {(r.doc_id, r.text) for r in line_dedup.without_repeated_passages(spark, docs(spark, rows)).collect()}
    assert got == {
        (None, long), (1, rows[0][1].replace(long + "\n", "")), (2, f"{short}\nown ending"), (3, rows[2][1]),
        (4, "head\ntail"), (5, f"{a}\nalone"), (6, None), (7, ""), (8, ""), (9, "x y"),
    }


def test_passages_inside_paragraphs_are_cut(spark):
    rng = np.random.default_rng(8)
    passage = " ".join(sentence(rng, 12) + "." for _ in range(5))
    rows = [(1, f"Own start. {passage} Own end."), (2, f"top\nOther start! {passage} Other end.\nlast"), (3, f"Third. {passage}\nlast")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_passages(spark, docs(spark, rows)).collect()}
    assert got == {1: (rows[0][1], []), 2: ("top\nOther start! Other end.\nlast", [1]), 3: ("Third.\nlast", [0])}


def test_repeated_passages_are_cut_to_their_end(spark):
    rng = np.random.default_rng(9)
    long, end = sentence(rng, 45), sentence(rng, 8)
    rows = [(1, f"{long}\none"), (2, f"{long}\n{end}\ntwo"), (3, f"{long}\n{end}\nthree")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(spark, docs(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: f"{end}\ntwo", 3: "three"}


@pytest.mark.parametrize("end", ["\n", ". ", "! ", "? ", "。", "！", "？"])
def test_passages_are_found_between_any_ends_of_sentences(spark, end):
    rng = np.random.default_rng(10)
    passage = "".join(sentence(rng, 3) + end for _ in range(15))  # more sentences than mostly make a passage
    rows = [(1, f"Own{end}{passage}Rest"), (2, f"Other{end}{passage}End")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(spark, docs(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: f"Other{end}End"}


def test_line_dedup_agrees_with_a_search_of_all_passages(spark):
    rng = np.random.default_rng(2)
    pool = [sentence(rng, int(n)) for n in rng.integers(1, 9, 12)]
    rows = [(i, "\n".join(rng.choice(pool, 12))) for i in range(60)]
    seen, gone = set(), {}
    for i, text in rows:
        lines = text.split("\n")
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                passage = tuple(lines[start:stop])
                if sum(len(line.split()) for line in passage) >= 15:
                    if passage in seen:
                        gone.setdefault(i, set()).update(range(start, stop))
                    seen.add(passage)
    got = line_dedup.without_repeated_passages(spark, docs(spark, rows), min_words=15).collect()
    assert {r.doc_id: set(r.removed_lines) for r in got if r.removed_lines} == gone
    assert len(got) == 60 and got[0].key == "own"


@pytest.mark.parametrize("min_words", [1, 7, 40, 90])
def test_passage_sizes_agree_with_counting_unit_by_unit(spark, min_words):
    rng = np.random.default_rng(11)
    texts = [[1] * 150, [*map(int, rng.integers(1, 4, 200))], [*map(int, rng.integers(1, 60, 90))], [min_words], []]

    def size(words):
        sums = np.cumsum(words)
        return int(np.argmax(sums >= min_words)) + 1 if len(sums) and sums[-1] >= min_words else 0

    rows = spark.createDataFrame(list(enumerate(texts)), "id int, words array<int>").withColumn("size", line_dedup._sizes(F.col("words"), min_words))
    assert {r.id: r.size for r in rows.collect()} == {k: [size(words[i:]) for i in range(len(words))] for k, words in enumerate(texts)}


def test_passages_of_many_one_word_sentences_are_cut(spark):
    rng = np.random.default_rng(12)
    passage = "".join(sentence(rng, 1) + "。" for _ in range(45))
    rows = [(1, f"Own。\n \n{passage}Rest"), (2, f" \n\nOther。{passage}End")]  # blank lines count in no passage
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_passages(spark, docs(spark, rows)).collect()}
    assert got == {1: (rows[0][1], []), 2: (" \n\nOther。End", [2])}


def similarity(a, b):
    bags = []
    for text in (a, b):
        w = text.lower().split()
        bags.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))))
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def test_signatures_estimate_weighted_similarity():
    count = np.array([3, 1, 8, 2, 5, 1, 2, 7])
    text, shingle = np.repeat([0, 1], 4), np.array([1, 2, 3, 4, 1, 2, 3, 5], dtype=np.uint64)
    points = near_duplicates.bag_signatures(text, shingle, count, 2, 4000)
    assert (points[0] == points[1]).mean() == pytest.approx((3 + 1 + 2) / (5 + 1 + 8 + 2 + 7), abs=0.03)


def test_classes_are_the_components_of_all_similar_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(12):  # chains of edits: neighbours are alike, the ends often are not
        text = sentence(rng, 60).split()
        for _ in range(8):
            rows.append((len(rows), " ".join(text)))
            text[int(rng.integers(60))] = "new" + str(len(rows))
    parent = list(range(len(rows)))
    for i, a in rows:
        for j, b in rows[:i]:
            if similarity(a, b) >= 0.8:
                old, new = parent[i], parent[j]
                parent = [new if p == old else p for p in parent]
    smallest = {p: min(i for i, q in enumerate(parent) if q == p) for p in parent}
    got = near_duplicates.near_duplicate_classes(spark, docs(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: smallest[parent[i]] for i, _ in rows}


def test_odd_texts_match_only_themselves(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "?"), (6, "one two"), (7, "One Two!"), (7, "One Two!"), (None, "lone")]
    got = near_duplicates.near_duplicate_classes(spark, docs(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6, None: None}
    assert near_duplicates.near_duplicate_classes(spark, docs(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 99)], "a long, b long"))
    got = components.connected_components(spark, links).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_contamination_agrees_with_a_search_of_all_windows(spark):
    rng = np.random.default_rng(4)
    vocabulary = ["a", "b", "C", "é"]
    items = [(i, " ".join(rng.choice(vocabulary, n))) for i, n in enumerate([14, 12, 10, 7, 3, 1])] + [(6, None), (7, "!"), (0, "b b b")]
    rows = [(i, " ".join(rng.choice(vocabulary, 80))) for i in range(40)] + [(90, items[0][1]), (91, None), (92, "é"), (93, "z")]
    rows.append((94, "z " * 30 + items[1][1] + ", z"))
    windows = {}
    for i, text in items:
        w = (text or "").lower().replace("!", "").split()
        for at in range(max(0, len(w) - 9) or bool(w)):
            windows.setdefault(tuple(w[at : at + 10]), set()).add(str(i))
    expected = {}
    for i, text in rows:
        w, hit, ids = (text or "").lower().replace(",", "").split(), set(), set()
        for window, own in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= own
        expected[i] = (len(w), len(hit), sorted(ids))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(spark, docs(spark, rows), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected


def test_contamination_without_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.contamination(spark, docs(spark, [(1, "a b")]), none).collect()] == [0]


def test_license_blocks_agree_with_comparing_every_window(spark):
    templates = (("x", "free to use and share by all"), ("y", "all rights are kept by us"))
    rng = np.random.default_rng(5)
    vocabulary = sorted({w for _, t in templates for w in t.split()}) + ["other"]
    vocabulary += ["other"] * 30
    rows = [(i, "\n".join(" ".join(rng.choice(vocabulary, 12)) for _ in range(12))) for i in range(50)] + [(60, None), (61, "")]
    expected = {}
    for i, text in rows:
        words = (text or "").split()
        for label, t in templates:
            own, last = set(t.split()), None
            for start in range(len(words)):
                block = words[start : start + license_scan.window_words(len(t.split()))]
                share = len(set(block) & own) / len(own)
                if words[start] in own and share >= 0.7:
                    stop = start + max(k for k, w in enumerate(block) if w in own) + 1
                    if last and start < last[1]:
                        last[1:3] = [max(last[1], stop), max(last[2], share)]
                    else:
                        last = [start, stop, share, label]
                        expected.setdefault(i, []).append(last)
    expected = {i: {(a, b - a, label, round(share, 9)) for a, b, share, label in found} for i, found in expected.items()}
    assert len(expected) > 5
    got = license_scan.license_notices(spark, docs(spark, rows), {"to use": "u"}, templates, 0.7).collect()
    assert {r.doc_id: {(b.start, b.size, b.label, round(b.containment, 9)) for b in r.blocks} for r in got if r.blocks} == expected
    for row in got:
        w = (dict(rows)[row.doc_id] or "").split()
        assert row.places == [i for i in range(len(w)) if w[i : i + 2] == ["to", "use"]]


def test_wrapped_notices_are_found_and_scattered_words_are_none(spark):
    wrapped = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated"
    apart = " ".join(f"{w} {'filler ' * 40}" for w in ("copyright", "all", "rights", "reserved"))
    rows = [
        (1, wrapped), (2, apart), (3, "Copyright (c) 2001 A. Person\nAll rights reserved."),
        (4, wrapped.replace("person", "individual")), (5, wrapped.replace("person", "individual").replace("granted", "given")),
        (6, "Licensed under the GNU General Public License, version 2"),  # short templates must be whole
    ]
    got = license_scan.license_notices(spark, docs(spark, rows)).collect()
    assert {r.doc_id: [b.label for b in r.blocks] for r in got} == {
        1: ["mit"], 2: [], 3: ["all-rights-reserved"], 4: ["mit"], 5: [], 6: ["gpl-2"],
    }


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:140] = vectors[100]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] + [1.0] * 23), (5060, [None] + [1.0] * 23)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(spark, table, table.where("vec_id % 20 = 0"), top=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    assert set(found) == set(range(0, 1500, 20))
    for q, ids in found.items():
        order = [i for i in np.lexsort((np.arange(1500), -exact[q])) if i != q][:10]
        hits += len(set(order) & set(ids))
    assert hits / (10 * len(found)) >= 0.9
    assert found[100] == list(range(101, 111))


def test_the_beam_grows_until_the_neighbours_are_found(spark):
    vectors = np.random.default_rng(7).normal(size=(1500, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(spark, table, table.where("vec_id % 50 = 0"), top=10, beam=1).collect()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(r.vec_id in np.argsort(-exact[r.query_id])[:10] for r in got)
    assert hits / 300 >= 0.9


def test_an_exact_check_finds_all_that_a_narrow_search_missed(spark):
    vectors = np.random.default_rng(8).normal(size=(4000, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(spark, table, table.where("vec_id % 100 = 0"), top=30, beam=1, recall=1.1).collect()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    found = {(r.query_id, r["rank"]): r.vec_id for r in got}
    assert found == {(q, k + 1): i for q in range(0, 4000, 100) for k, i in enumerate(np.argsort(-exact[q])[:30])}


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.1])], "vec_id long, embedding array<double>")
    got = neighbours.nearest(spark, table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 0.5), (2, 2, -1.0)]


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    items = [(1, "common"), (2, " ".join(f"w{i}" for i in range(10)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs(spark, [(1, "a common word " * 12), (2, f"x {items[1][1]} y")])
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, table, str(tmp_path)).collect()] == [1]


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs_in = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert 0 < out.count() < docs_in.count()
    assert out.where("n_tokens is null").count() == 0


def test_pipeline_stages_keep_clashing_columns(spark, tmp_path):
    rng = np.random.default_rng(10)
    names = ["score", "key", "removed_lines", "toxic_sentences", "row", "hit", "first", "runs", "code"]
    texts = [" ".join(sentence(rng, 12) + "." for _ in range(6)) for _ in range(8)] + [None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    spark.createDataFrame([(1, "w " * 12)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    want = list(map(tuple, table.collect()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, str(tmp_path))
        assert out.columns == table.columns, name
        assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0]), name
    last = corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path))
    assert sorted(r.runs for r in last.collect()) == sorted(f"runs{i}" for i in range(10))
