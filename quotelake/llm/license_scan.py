"""License notices in documents: fixed phrases, and a set-similarity join with notice templates.

A text block is a window of consecutive words, across line ends, that has room for the template
and some words between its own (``window_words``). It carries the template's license if it holds
at least ``containment`` of the template's distinct words. The join that finds all such blocks is exact:

1. The scan keeps, of each document, only the words that occur in some template, with their places.
2. A template's words are ordered by their number in the documents, rarest first.
3. *Prefix filter:* a block that reaches the threshold must hold one of the template's first
   ``n - needed + 1`` words, which are its rarest. Places and templates are joined on these alone.
4. *Length filter:* enough template words must stand around such a place at all.
5. The remaining windows around the place are compared in full. Overlapping ones are one notice.

Everything is built-in functions and joins. Phrases are found by their words' places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.decontaminate import words_of
from quotelake.llm.shared import document_key, documents_of, written

CONTAINMENT = 0.9  # one word of ten may differ; shorter templates must be whole
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Usual short notices and opening sentences of licenses, with the license each stands for.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("agpl-3", "Licensed under the GNU Affero General Public License, version 3"),
    ("mpl", "Subject to the terms of the Mozilla Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "Copyright all rights reserved"),
)


def window_words(template_words: int | Column) -> int | Column:
    """Words of a block: room for names and years in the notice, and for comment signs or line numbers."""
    return 2 * template_words + 8


def _phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after another."""
    parts = phrase.split(" ")

    def here(first: Column, i: Column) -> Column:
        same = first == parts[0]
        for k, part in enumerate(parts[1:], 1):
            same = same & (F.get(words, i + k) == part)
        return F.when(same, i)

    return F.when(F.array_contains(words, parts[-1]), F.array_compact(F.transform(words, here))).otherwise(
        F.array().cast("array<int>")
    )


def license_notices(
    spark: SparkSession,
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, key, n_words, places, phrase_labels, blocks.

    ``places`` are the sorted first words (from 0) of all phrases, ``phrase_labels`` their sorted
    labels. ``blocks`` lists the notices that meet a template: start (first word from 0), size in words,
    label, containment.
    A null text has no words. Rows equal in ID and text get equal results.
    """
    listed = written(
        spark,
        spark.range(1).select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), words_of(F.lit(t)).alias("all"))
            for i, (label, t) in enumerate(templates)
        ])).alias("x")).select("x.template", "x.label", F.array_distinct("x.all").alias("words"), window_words(F.size("x.all")).alias("span")),
        "templates",
    )
    known = listed.select("words", "span").collect()
    vocabulary, widest = sorted({w for r in known for w in r.words}), max(r.span for r in known)
    scanned = documents_of(docs, id_col, text_col).select(
        "doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"), words_of(F.col("text")).alias("words")
    )
    found = {p: _phrase_places(F.col("words"), p) for p in phrases}
    held = F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word"))))
    scan = written(
        spark,
        scanned.select(
            "doc_id", "key", F.size("words").alias("n_words"),
            F.struct(*[found[p].alias(f"p{i}") for i, p in enumerate(phrases)]).alias("phrases"),
            F.array_compact(held).alias("held"),
        ),
        "notices",
    )
    counts = scan.select(F.explode("held.word").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    needed = F.ceil(containment * F.size("words") - 1e-9)
    ordered = (
        listed.select("template", "label", "span", needed.alias("needed"), F.explode("words").alias("word"))
        .join(counts, "word", "left")
        .groupBy("template", "label", "span", "needed")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("order"))
        .withColumn("order", F.transform("order", lambda x: x["word"]))
    )
    prefix = F.slice("order", F.lit(1), (F.size("order") - F.col("needed") + 1).cast("int"))
    prefixes = written(spark, ordered.select("*", F.explode(prefix).alias("word")), "prefixes")
    rare = [r.word for r in prefixes.select("word").distinct().collect()]
    around = F.transform("held", lambda x, i: F.when(
        x["word"].isin(rare),
        F.struct("key", x["word"].alias("word"), x["at"].alias("at"), F.slice("held", F.greatest(i - widest + 2, F.lit(1)), 2 * widest - 1).alias("near")),
    ))
    probes = scan.select(F.explode(F.array_compact(around)).alias("x")).select("x.*")
    own = F.filter("near", lambda x: F.array_contains("order", x["word"]) & (F.abs(x["at"] - F.col("at")) < F.col("span")))

    def window(first: Column) -> Column:
        inside = F.filter("own", lambda x: x["at"].between(first["at"], first["at"] + F.col("span") - 1))
        return F.struct(
            first["at"].alias("start"),
            (F.element_at(inside, -1)["at"] + 1).alias("stop"),
            F.size(F.array_distinct(F.transform(inside, lambda x: x["word"]))).alias("common"),
        )

    windows = (
        probes.join(F.broadcast(prefixes), "word").withColumn("own", own)
        .where(F.size(F.array_distinct("own.word")) >= F.col("needed"))
        .select("key", "template", "label", "needed", F.size("order").alias("n"), F.explode(F.transform(F.filter("own", lambda x: x["at"] <= F.col("at")), window)).alias("w"))
        .where(F.col("w.common") >= F.col("needed"))
        .select("key", "template", "label", "w.start", "w.stop", (F.col("w.common") / F.col("n")).alias("containment")).distinct()
    )
    in_order = Window.partitionBy("key", "template").orderBy("start")
    apart = F.col("start") >= F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    notices = (
        windows.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("notice", F.sum("apart").over(in_order))
        .groupBy("key", "template", "label", "notice")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.max("containment").alias("containment"))
    )
    block = F.struct("start", (F.col("stop") - F.col("start")).alias("size"), "label", "containment")
    by_document = notices.groupBy("key").agg(F.array_sort(F.collect_set(block)).alias("blocks"))
    places = [F.col(f"phrases.p{i}") for i in range(len(phrases))]
    labels = [F.when(F.size(p) > 0, label) for p, label in zip(places, phrases.values())]
    return scan.drop("held").join(by_document, "key", "left").select(
        "doc_id", "key", "n_words",
        F.array_sort(F.concat(*places)).alias("places"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("phrase_labels"),
        F.coalesce("blocks", F.array().cast("array<struct<start:int,size:int,label:string,containment:double>>")).alias("blocks"),
    )
