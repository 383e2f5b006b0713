"""Finding benchmark items in documents: an exact containment join on rare shingles.

An item is searched as windows of ``window_words`` consecutive words (one window if it is
shorter). A window occurs where a document holds exactly its words in a row.

1. Every window is covered by two shingles of half its length. A bitmap of all benchmark
   shingles, of bounded size, picks the places of the documents that can matter; only
   those places leave the scan.
2. Shingles are ordered by their number in the documents. An occurrence must hold both
   shingles of a window, so a join on the rarer one finds every candidate, and a
   shingle common in all texts is hardly ever joined on.
3. The shingle's place fixes where the window starts; windows that would begin before or end
   after the document go at once.
4. A candidate counts only if the window's other shingle stands at its place as well: the
   shingles are compared as text, so the containment is exact.

All steps are built-in functions and joins. Nothing is ever paired but a place with the windows
that share its rare shingle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.shared import document_key, documents_of, written

WINDOW_WORDS = 10
BITMAP_WORDS = 1 << 16  # 64 bits each: 512 KB
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, A to Z in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spaced = F.trim(F.regexp_replace(F.coalesce(lower, F.lit("")), NOT_WORD, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def _shingle(words: Column, start: Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """item_id, window (its text), size, and its two covering shingles of ``half`` words."""
    listed = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(window_words))
    each = listed.select(
        "item_id", "words", size.alias("size"), F.ceil(size / 2).cast("int").alias("half"),
        F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"),
    )
    words = F.col("words")
    return each.select(
        "item_id", "size", "half",
        _shingle(words, F.col("at"), F.col("size")).alias("window"),
        _shingle(words, F.col("at"), F.col("half")).alias("head"),
        _shingle(words, F.col("at") + F.col("size") - F.col("half"), F.col("half")).alias("tail"),
    ).distinct()


def _hash(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def _hashed_at(words: Column, size: int) -> Callable[[Column, Column], Column]:
    """For F.transform: the hash of the ``size`` words from each place on."""
    return lambda _, i: _hash(words, i, size)


def _marked_in(bits: Column) -> Callable[[Column, Column], Column]:
    """For F.transform: the place of each hash whose bit is set, else null."""

    def place(h: Column, i: Column) -> Column:
        number = F.get(bits, F.shiftright(h, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1)).cast("int"))
        return F.when(F.getbit(number, h.bitwiseAND(F.lit(63)).cast("int")) == 1, i)

    return place


def _places(found: Column, words: Column, size: int) -> Column:
    """The found places with their shingles as text."""
    return F.transform(
        found,
        lambda i: F.struct(F.lit(size).alias("half"), i.alias("at"), _shingle(words, i, size).alias("shingle")),
    )


def _bitmap(spark: SparkSession, shingles: DataFrame) -> DataFrame:
    """One row with an array of BITMAP_WORDS numbers: the bits of all shingles' hashes."""
    bits = shingles.select(
        F.expr(f"shiftright(hash, 6) & {BITMAP_WORDS - 1}").alias("id"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit")
    ).groupBy("id").agg(F.bit_or("bit").alias("bits"))
    every = spark.range(BITMAP_WORDS).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda x: x["bits"]).alias("bits"))


def contamination(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, key, n_words, n_hit, item_ids, passages.

    ``items`` has item_id and text. ``n_hit`` counts the document's words inside any occurrence,
    ``passages`` lists the occurrences (first word from 0, words), ``item_ids`` their items as
    sorted text. Null texts have no words and wordless items never occur. Repeated items count
    once. Rows equal in ID and text get equal results.
    """
    windows = written(spark, _windows(documents_of(items, "item_id").withColumnRenamed("doc_id", "item_id"), window_words), "windows")
    halves = sorted(r.half for r in windows.select("half").distinct().collect())  # at most half a window's words
    scanned = documents_of(docs, id_col, text_col).select(
        "doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"), words_of(F.col("text")).alias("words")
    )
    places = [F.array().cast("array<struct<half:int,at:int,shingle:string>>")]
    for half in halves:
        own = windows.where(F.col("half") == half)
        texts = own.select(F.split("head", " ").alias("w")).union(own.select(F.split("tail", " ")))
        bitmap = _bitmap(spark, texts.select(_hash(F.col("w"), F.lit(0), half).alias("hash")))
        scanned = scanned.withColumn(f"bits{half}", bitmap.scalar())
        words = F.col("words")
        hashes = F.transform(words, _hashed_at(words, half))
        found = F.array_compact(F.transform(hashes, _marked_in(F.col(f"bits{half}"))))
        places.append(_places(found, words, half))
    scan = written(spark, scanned.select("doc_id", "key", F.size("words").alias("n_words"), F.concat(*places).alias("places")), "places")
    place = scan.select("key", "n_words", F.explode("places").alias("p")).select("key", "n_words", "p.*")
    counts = place.groupBy("half", "shingle").agg(F.count("*").alias("n"))
    rated = (
        windows.select("window", "size", "half", "head", "tail").distinct()
        .join(counts.toDF("half", "head", "n_head"), ["half", "head"])
        .join(counts.toDF("half", "tail", "n_tail"), ["half", "tail"])
    )
    head_first = F.col("n_head") <= F.col("n_tail")
    shift = F.col("size") - F.col("half")
    rare = rated.select(
        "window", "size", "half",
        F.when(head_first, F.col("head")).otherwise(F.col("tail")).alias("shingle"),
        F.when(head_first, 0).otherwise(shift).alias("before"),
        F.when(head_first, F.col("tail")).otherwise(F.col("head")).alias("other"),
        F.when(head_first, shift).otherwise(0).alias("other_before"),
    )
    start = F.col("at") - F.col("before")
    candidates = (
        place.join(rare, ["half", "shingle"])
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .select("key", "window", "size", "half", start.alias("start"), (start + F.col("other_before")).alias("at"), F.col("other").alias("shingle"))
    )
    found = written(
        spark,
        candidates.join(place.drop("n_words"), ["key", "half", "at", "shingle"], "left_semi").select("key", "window", "start", "size"),
        "occurrences",
    )
    passages = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("passages"))
    ids = (
        found.select("key", "window").distinct().join(windows.select("window", "item_id"), "window")
        .groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    covered = F.aggregate(
        "passages",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, p: F.struct(
            F.greatest(a["end"], p["start"] + p["size"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), p["start"] + p["size"] - F.greatest(a["end"], p["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return (
        scan.drop("places").join(passages, "key", "left").join(ids, "key", "left")
        .select(
            "doc_id", "key", "n_words",
            F.coalesce(covered, F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("passages", F.array().cast("array<struct<start:int,size:int>>")).alias("passages"),
        )
    )
