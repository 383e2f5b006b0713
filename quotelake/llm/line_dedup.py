"""Removing passages that an earlier document already holds, by winnowed fingerprints of sentences.

A document is its sequence of units that hold a word: lines, cut at the ends of sentences too, so
a passage is also found where it is set into a paragraph. A passage is a run of units with at
least ``min_words`` words.

1. *Winnowing.* A window of ``min_words`` words moves over the units. The three neighbouring units with the
   smallest common hash in each window are a fingerprint (a window of fewer units is one itself).
   Equal passages have equal windows and so the same fingerprint, and neighbouring windows mostly
   share theirs. This happens inside each document's row; only the chosen positions leave it.
2. *Joining positions.* Fingerprints that stand at one position only cannot belong to a repeated
   passage; they leave here, and so do documents without any other.
3. *Extending.* Around the other positions the match is extended both ways: from the start of each
   window to its end, and on to the units that the next window's passages do not end with. The content
   is compared with the earliest passage (by document ID, then unit) that extends in the same way.
4. The units of all later passages go. Together these passages reach exactly from the first to the
   last unit that an earlier text also holds.

A fingerprint or passage shared by a third of all documents is reduced by partial aggregation to its
earliest place, and each other place meets only that one; places are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.shared import documents_of, written

MIN_WORDS = 40
ENDS = ["\n", ". ", "! ", "? ", "\u3002", "\uff01", "\uff1f"]  # of a unit, which keeps them
CUT = "\uffff"  # no character of any text
DOCUMENT = ["code", "doc_id"]
GRAM = 3  # units in a fingerprint
LONGEST_BLOCK = 32  # of neighbours that are added up, or compared, in advance
PLACE_BITS = 20  # of a fingerprint: they tell its positions apart


def _code(text: Column) -> Column:
    """With the ID, this tells documents apart."""
    return F.xxhash64(text)


def _cut(text: Column, line_break: str = "\n") -> Column:
    """All units of a text; put together they are the text, unless its line breaks become something else."""

    def marked(end: str) -> Callable[[Column], Column]:
        """Looking for an end is much cheaper than replacing it, and most texts lack some."""
        new = (line_break if end == "\n" else end) + CUT
        return lambda text: F.when(F.contains(text, F.lit(end)), F.replace(text, F.lit(end), F.lit(new))).otherwise(text)

    for end in ENDS:
        text = _once(text, marked(end))
    return F.split(text, CUT, -1)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often a lambda in ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sketches(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document: for each unit that holds a word its hash, how many units the passage from it on has
    (0 where the text ends before) and the place of its window's fingerprint; and all fingerprints."""

    def words(bare: Column) -> Column:
        return F.octet_length(bare) - F.octet_length(F.replace(bare, F.lit(" "), F.lit(""))) + 1

    # Every step is its own column: what a lambda reads is then computed once per document, not once per unit.
    bare = F.filter(F.transform(_cut(F.col("text"), ""), lambda x: F.trim(x)), lambda x: x != "")
    units = docs.where(F.col("text").isNotNull()).select(_code(F.col("text")).alias("code"), "doc_id", bare.alias("bare"))
    hashes = F.transform("bare", lambda x: F.xxhash64(x)).alias("hash")
    sized = units.select(*DOCUMENT, hashes, _sizes(F.transform("bare", words), min_words).alias("size"))
    marked = sized.select("*", _fingerprints().alias("windows"))
    return marked.select(
        *DOCUMENT, "hash", "size", F.transform("windows", _place).alias("place"),
        F.array_distinct(F.filter("windows", lambda f: f.isNotNull())).alias("fingerprints"),
    )


def _blocks(values: Column, join: Callable[[Column, Column], Column], use: Callable[[dict[int, Column]], Column]) -> Column:
    """``use`` of arrays by length 1, 2, 4 and so on: what so many neighbours, from each place on, are together."""

    def grown(length: int, blocks: dict[int, Column]) -> Callable[[Column], Column]:
        def more(array: Column) -> Column:
            known = blocks | {length: array}
            if length == LONGEST_BLOCK:
                return use(known)
            return _once(F.transform(array, lambda x, i: join(x, F.get(array, i + length))), grown(2 * length, known))

        return more

    return _once(values, grown(1, {}))


def _sizes(words: Column, min_words: int) -> Column:
    """From each unit on, how many units hold ``min_words`` words; 0 where the text ends before."""

    def counted(one: Column, i: Column) -> Column:
        """One by one; the sum stands above the number of units."""
        unit = 1 << 32
        full = F.lit(min_words * unit)
        found = F.aggregate(
            F.slice(one, i + 1, min_words), F.lit(0).cast("long"), lambda seen, n: F.when(seen < full, seen + n * F.lit(unit) + 1).otherwise(seen)
        )
        return _once(found, lambda seen: F.when(seen >= full, seen.bitwiseAND(unit - 1)).otherwise(0).cast("int"))

    def of_sums(sums: dict[int, Column]) -> Column:
        def search(i: Column, short: int, seen: Column | None, length: int) -> Column:
            """``short`` units, with the words ``seen``, are too few; is it also too few with ``length`` more?"""
            if length == 0:
                few = short < 2 * LONGEST_BLOCK - 1
                return F.when(F.get(sums[1], i + short).isNull(), 0).otherwise(F.lit(short + 1) if few else counted(sums[1], i))
            if short + length >= min_words:  # every unit holds a word, so these are enough
                return search(i, short, seen, length // 2)
            block = F.get(sums[length], i + short)
            more = block if seen is None else seen + block
            return F.when(more < min_words, search(i, short + length, more, length // 2)).otherwise(search(i, short, seen, length // 2))

        return F.transform(sums[1], lambda _, i: search(i, 0, None, LONGEST_BLOCK))

    return _blocks(words, lambda a, b: a + b, of_sums)


def _place(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")


def _fingerprints() -> Column:
    """Each window's smallest gram of units, or null; the last bits are those of its place."""
    low = (1 << PLACE_BITS) - 1

    def placed(content: Column, i: Column) -> Column:
        return content.bitwiseAND(~low).bitwiseOR(i.cast("long").bitwiseAND(low))

    def least(blocks: dict[int, Column], size: Column, i: Column) -> Column:
        """Two blocks, which may overlap, cover a window."""
        count = size - (GRAM - 1)
        inside = F.when(count > 2 * LONGEST_BLOCK, F.array_min(F.slice(blocks[1], i + 1, count)))
        for length in sorted(blocks, reverse=True):
            inside = inside.when(count >= length, F.least(F.get(blocks[length], i), F.get(blocks[length], i + count - length)))
        return inside.when(size > 0, placed(F.xxhash64(F.slice("hash", i + 1, size)), i))

    def grams(hashes: Column) -> Column:
        return F.transform(hashes, lambda first, i: placed(F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, GRAM)]), i))

    return _blocks(_once(F.col("hash"), grams), F.least, lambda blocks: F.transform("size", lambda size, i: least(blocks, size, i)))


def joined_positions(sketches: DataFrame) -> DataFrame:
    """The positions of fingerprints that occur at several ones: mark, place, code, doc_id."""
    found = sketches.select(*DOCUMENT, F.explode("fingerprints").alias("fingerprint"))
    mark = F.shiftright("fingerprint", PLACE_BITS).alias("mark")
    position = F.xxhash64("doc_id", "code", "fingerprint")  # a number: cheaper to aggregate than its parts
    shared = found.groupBy(mark).agg(F.min(position).alias("low"), F.max(position).alias("high")).where("low != high")
    return found.select(*DOCUMENT, mark, _place(F.col("fingerprint")).alias("place")).join(shared.select("mark"), "mark", "left_semi")


def _at_places() -> Column:
    """For each place up to the last of the ascending ``places`` whether it is one of them."""

    def up_to(place: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("places", k - 1)).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(False), place - before - 1), F.array(F.lit(True)))

    return F.flatten(F.transform("places", up_to))


def _passages(sketches: DataFrame) -> DataFrame:
    """The passages from each unit on whose fingerprint stands at one of the document's ``places``: content,
    check, start and end (among the units that hold a word)."""

    def of_start(hashes: Column, sizes: Column, shared: Column, place: Column, i: Column) -> Column:
        size, following = F.get(sizes, i), F.coalesce(F.get(sizes, i + 1), F.lit(0))
        longest = F.greatest(size, F.when(following > 0, following).otherwise(F.size(hashes) - i))

        def passage(units: Column) -> Column:
            return _once(F.slice(hashes, i + 1, units), lambda run: F.struct(
                F.xxhash64(run).alias("content"), F.xxhash64(F.lit(1), run).alias("check"),
                i.alias("start"), (i + units - 1).alias("end"),
            ))

        return F.when((size > 0) & F.get(shared, place), F.transform(F.sequence(size, longest), passage)).otherwise(F.array())

    def of_document(hashes: Column, sizes: Column, shared: Column) -> Column:
        return F.transform("place", lambda place, i: of_start(hashes, sizes, shared, place, i))

    every = F.flatten(_once(F.col("hash"), lambda h: _once(F.col("size"), lambda s: _once(_at_places(), lambda at: of_document(h, s, at)))))
    return sketches.select(*DOCUMENT, F.explode(every).alias("x")).select(*DOCUMENT, "x.*")


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return (a["code"] == b["code"]) & a["doc_id"].eqNullSafe(b["doc_id"])


def repeated_runs(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document (code, doc_id) the runs of units, start to end, in passages that occur earlier.

    Only units that hold a word count, from 0.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    sketches = written(spark, _sketches(docs, min_words), "sketches")
    holders = joined_positions(sketches).groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("place"))).toDF(*DOCUMENT, "places")
    held = sketches.join(holders, _same_document(sketches, holders)).select(*[sketches[c] for c in (*DOCUMENT, "hash", "size", "place")], "places")
    near = written(spark, _passages(held), "passages")
    place = F.struct("doc_id", "code", "start")
    first = near.groupBy("content", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = near.join(first.drop("last"), ["content", "check"]).where(place != F.col("first"))
    in_doc = Window.partitionBy(*DOCUMENT).orderBy("start", "end")
    reached = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.select(*DOCUMENT, "start", "end", F.when(F.col("start") <= reached, 0).otherwise(1).alias("run"))
    return runs.withColumn("run", F.sum("run").over(in_doc)).groupBy(*DOCUMENT, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("run")


def without_repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from the text.

    All rows and columns stay; the array column ``removed_lines`` is added: the lines, from 0,
    that went or lost sentences. The first holder of a passage, by ID and place, keeps it.
    A passage repeated within one document is cut there too. A document may end up empty.
    A null text stays null. Rows equal in ID and text are one document and get the same
    text. A null ID sorts first. Passages shorter than ``min_words`` words always stay.
    """
    runs = repeated_runs(spark, documents_of(docs, id_col, text_col), min_words)
    cut = runs.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))
    keyed = docs.select(F.struct("*").alias("row"), _code(F.col(text_col)).alias("code"), F.col(id_col).alias("doc_id"))
    text, gone, units = F.col("row")[text_col], F.col("gone"), F.col("units")

    def piece(run: Column, i: Column) -> Column:
        """What stands between the run before and this one; a line that the run ends also ends here."""
        first = F.when(i == 0, 0).otherwise(F.get(gone, i - 1)["end"] + 1)
        left = F.array_join(F.slice(units, first + 1, run["start"] - first), "")
        open_line = (left != "") & ~F.endswith(left, F.lit("\n")) & F.endswith(F.get(units, run["end"]), F.lit("\n"))
        return F.when(open_line, F.concat(F.rtrim(left), F.lit("\n"))).otherwise(left)

    last = F.element_at(gone, -1)["end"] + 1
    rest = F.array_join(F.slice(units, last + 1, F.size(units) - last), "")
    kept = F.concat(F.array_join(F.transform(gone, piece), ""), rest)
    kept = F.when(rest == "", F.rtrim(kept, F.lit(" \n"))).otherwise(kept)
    line = F.transform(gone, lambda r: F.sequence(_line(units, r["start"]), _line(units, r["end"])))
    new = F.when(gone.isNull(), text).otherwise(kept)
    out = [new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    split = keyed.join(cut, _same_document(keyed, cut), "left").withColumn("units", F.when(F.col("runs").isNotNull(), _cut(text)))
    split = split.withColumn("gone", F.when(F.col("runs").isNotNull(), _among_all_units()))
    return split.select(*out, F.coalesce(F.array_distinct(F.flatten(line)), F.array().cast("array<int>")).alias("removed_lines"))


def _among_all_units() -> Column:
    """The ``runs``, counted in all ``units`` and not only in those that hold a word."""
    numbers = F.transform("units", lambda x, i: F.when(F.trim(x, F.lit(" \n")) != "", i))

    def counted(filled: Column) -> Column:
        return F.transform("runs", lambda r: F.struct(F.get(filled, r["start"]).alias("start"), F.get(filled, r["end"]).alias("end")))

    return _once(F.filter(numbers, lambda i: i.isNotNull()), counted)


def _line(units: Column, unit: Column) -> Column:
    """The number of the line that a unit stands in."""
    return F.size(F.filter(F.slice(units, 1, unit), lambda x: F.endswith(x, F.lit("\n"))))
