"""Operators that judge or rewrite one text at a time. All texts here are made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import language, quality, sentencepiece_codec, toxicity, url_filter, words

SCHEMA = "doc_id bigint, text string, score string, tokens string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "?!", "a" * 200_000, "same words here", "same words here", "日本語 🙂 \x00"]


def test_words_hash_alike_only_if_equal_apart_from_case():
    data, ends = words.column_bytes(pa.array(["One two one", None, "TWO-onE", "étwo"]))
    start, value, count = words.words(data, ends)
    assert count.tolist() == [3, 0, 2, 1]
    one, two, again, upper, last, other = value.tolist()
    assert one == again == last and two == upper and len({one, two, other}) == 3


def test_words_do_not_join_across_texts_or_pieces():
    text = "word " * (words.BLOCK_BYTES // 4)
    data, ends = words.column_bytes(pa.array(["ab", "cd", text]))
    _, value, count = words.words(data, ends)
    assert count.tolist() == [1, 1, words.BLOCK_BYTES // 4]
    assert len(set(value.tolist())) == 3


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return sentencepiece_codec.load_model(file.read())


def test_tokens_equal_the_library_and_round_trip(spark, pieces):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(4)
    drawn = ["".join(rng.choice(list("ab  the\n1é▁🙂.日"), 60)) for _ in range(300)]
    unspaced = ["".join(rng.choice(list(letters), n)) for letters, n in 40 * [("etaoins", 400), ("tion", 300)]]
    long = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 200_000))
    texts = [*ODD, long, "  two  spaces  ", "<s> is no control piece", *drawn, *unspaced]
    got = sentencepiece_codec.with_tokens(docs(spark, texts), pieces).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        ids = library.encode(text or "")
        assert row.tokens == ids
        assert row.decoded == library.decode(ids)
    assert got[0].score == "own"


def test_known_words_are_not_encoded_again(pieces, monkeypatch):
    made, encode_parts = [], sentencepiece_codec.encode_parts
    monkeypatch.setattr(sentencepiece_codec, "encode_parts", lambda m, parts: made.append(parts) or encode_parts(m, parts))
    known = sentencepiece_codec.KnownParts()
    blocks = [["", ""], ["one two  two", "two one"], ["two one", ""], ["three  two"]]
    got = [[ids.tolist() for ids in sentencepiece_codec.encode(pieces, texts, known)] for texts in blocks]
    assert made == [[], ["▁one", "▁two", "▁▁two"], [], ["▁three"]]
    assert got == [[ids.tolist() for ids in sentencepiece_codec.encode(pieces, texts)] for texts in blocks]


def test_toxic_sentences_are_found_from_document_labels(spark):
    rng = np.random.default_rng(1)
    common = ["river", "stone", "cloud", "table", "green", "walks", "under", "seven"]

    def text(bad):
        lines = [" ".join(rng.choice(common, 6)) + "." for _ in range(5)]
        if bad:
            lines[int(rng.integers(5))] = f"{rng.choice(common)} grumblefoot {rng.choice(common)}."
        return " ".join(lines)

    labels = np.arange(300) % 5 == 0
    model = toxicity.fit([text(bad) for bad in labels], labels)
    held = [text(bad) for bad in labels]
    rows = toxicity.with_toxicity(docs(spark, [*held, *ODD]), model).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in rows[:300]] == labels.tolist()
    for row in rows[:300]:
        for span in row.toxic_sentences:
            assert "grumblefoot" in row.text[span.start : span.stop]
    assert all(0 <= r.score < 0.5 and not r.toxic_sentences for r in rows[300:])


def test_toxicity_learns_from_long_documents_where_short_ones_lack(spark):
    rows = [(i, f"plain words number{i} here. " * 3 + f"some {'fine' if i % 4 else 'vile'} thing{i}.") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(spark, docs(spark, rows), labels, documents=120, characters=80)
    assert len(model.hashes)


def test_toxicity_without_toxic_examples_finds_nothing(spark):
    model = toxicity.fit(["some words", "more words"], np.array([0, 0]))
    assert all(r.score < 0.5 for r in toxicity.with_toxicity(docs(spark, ODD), model).collect())
    assert toxicity.with_toxicity(docs(spark, []), model).count() == 0


def test_languages_are_learned_and_letterless_texts_undetermined(spark):
    rng = np.random.default_rng(2)
    syllables = {"aa": ["ko", "ta", "ni", "mu"], "bb": ["str", "eng", "isch", "öl"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(syllables[lang], 2)) for _ in range(n))

    names = ["aa", "bb"] * 100
    model = language.fit([text(n, 12)[:64] for n in names], names, steps=60)
    rows = language.with_language(docs(spark, [*(text(n, 80) for n in names), *ODD]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:200]] == names
    assert [r.lang_pred for r in rows[200:204]] == ["und"] * 4
    assert {r.lang_pred for r in rows[204:]} <= {"aa", "bb"}
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_separates_repetition_from_prose(spark):
    rng = np.random.default_rng(3)
    vocabulary = np.array(["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(500)])

    def text(good):
        chosen = rng.choice(vocabulary, 40)
        return " ".join(chosen) if good else " ".join(np.repeat(chosen[:5], 8))

    labels = np.arange(200) % 4 != 0
    held = [np.flatnonzero(row) for row in quality.indicators(*words.column_bytes(pa.array([text(g) for g in labels])))]
    model = quality.fit(held, labels)
    rows = quality.with_quality(docs(spark, [*(text(g) for g in labels), *ODD]), model).orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in rows[:200]] == labels.tolist()
    assert all(0 <= r.score <= 1 for r in rows)
    assert rows[200].score == rows[201].score


def test_urls_follow_the_longest_rule_then_the_vocabulary(spark):
    urls = {
        "http://WWW.Example.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.net/casino": ("a.net", "/casino", None, "block"),
        "http://a.net/casinoville": ("a.net", "/casinoville", None, "allow"),
        "http://ads.a.net/x": ("ads.a.net", "/x", None, "allow"),
        "http://ads.a.net/cheap": ("ads.a.net", "/cheap", None, "block"),
        "no scheme/free": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rules = {"org/": "allow", "example.org/es/": "block"}
    got = url_filter.with_url_verdicts(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())


def test_language_without_anything_to_learn_from(spark):
    schema = "doc_id long, text string, lang string"
    for rows in ([], [(1, "some words", None), (2, None, "en"), (None, "a b", "en")]):
        table = spark.createDataFrame(rows, schema)
        got = language.with_language(table, language.fit_on_labels(table)).collect()
        assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * len(rows)


def test_language_learns_from_the_documents_with_the_smallest_hashes(spark, monkeypatch):
    from pyspark.sql import functions as F

    table = spark.range(5_000).select(F.col("id").alias("doc_id"), F.format_string("text %d", "id").alias("text"), F.lit("en").alias("lang"))
    seen = []
    monkeypatch.setattr(language, "fit", lambda pieces, languages: seen.extend(pieces))
    language.fit_on_labels(table, documents=50, pieces=1)
    wanted = table.orderBy(F.xxhash64("doc_id")).limit(50).collect()
    assert sorted(seen) == sorted(r.text for r in wanted)


def test_quality_tells_texts_of_one_shape_apart_by_their_words(spark):
    rng = np.random.default_rng(12)

    def text(good):  # made-up words of one length, so that only the words themselves differ
        own = ["river", "stone", "cloud", "field"] if good else ["click", "offer", "bonus", "prize"]
        return " ".join(rng.permutation([*own, "about", "other", "there", "which"]))

    rows = [(i, text(i % 2)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality.fit_on_labels(spark, table, labels, documents=100)
    scores = {r.doc_id: r.score for r in quality.with_quality(table, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in scores)
    assert quality.with_quality(table.limit(0), quality.fit_on_labels(spark, table.limit(0), labels)).count() == 0
