"""Finding licence statements in texts by diagonal voting.

Templates are short phrases, which must stand in a text word for word, and
notices, of which most words must. Every run of three words in every text is hashed;
those that occur in a template are joined to their template positions. Matches of
one statement lie on one diagonal (position in the text minus position in the
template), so the matches are counted by diagonal. Words left out or put in move
the rest of a notice to a neighbouring diagonal; such diagonals are merged before
the notice's coverage is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import HashFilter, Words, slices
from ledgerlake.session import ship_package

GRAM = 3
# Template word runs are sent to every executor, so their number is bounded.
MOST_TEMPLATE_GRAMS = 100_000

# Phrases that name a licence by themselves: (label, words).
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# What Creative Commons licences are called after "creative commons", by label.
CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}
# Common short statements, and opening passages of licence texts and notices: (label, words).
# Words in brackets, three at least, tell a licence from others with a like notice and must stand unbroken.
NOTICES = [
    *((label, f"licensed under the [gnu{kind} general public] license{version}") for version in ("", " version 3")
      for label, kind in (("gpl", ""), ("lgpl", " lesser"), ("agpl", " affero"))),
    *((label, f"under the terms of the [gnu{kind} general public] license")
      for label, kind in (("gpl", ""), ("lgpl", " lesser"), ("agpl", " affero"))),
    ("bsd", "licensed under the bsd license"),
    ("mpl-2", "licensed under [the mozilla public] license 2 0"),
    ("apache-2", "licensed under [the apache license 2] 0"),
    ("cc-by", "licensed under [cc by 4] 0"),
    *((label, f"creative commons [{name} {version}] {region}") for label, name in CREATIVE_COMMONS.items()
      for version, region in (("4 0", "international"), ("3 0", "unported"))),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
                 "http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    *((label, f"this {work} is free software you can redistribute it and or modify it under the terms of the [gnu{kind} general "
              "public] license as published by the free software foundation")
      for label, work, kind in (("gpl", "program", ""), ("lgpl", "library", " lesser"), ("agpl", "program", " affero"))),
    ("mpl-2", "this source code form is subject to the terms of [the mozilla public] license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons [attribution 4 0] international license"),
]


def _grams_of(phrase: str) -> tuple[np.ndarray, list[str]]:
    words = Words(pa.array([phrase]))
    hashes, at, length = words.grams(GRAM)
    return hashes, [words.text(a, n) for a, n in zip(at, length)]


def _count(phrase: str) -> int:
    return len(Words(pa.array([phrase])).starts)


def _named(phrase: str) -> list[int]:
    """Positions of the word runs within the brackets."""
    before, _, rest = phrase.partition("[")
    first = _count(before)
    return list(range(first, first + _count(rest.partition("]")[0]) - GRAM + 1))


def _matcher(known: np.ndarray):
    """Per text: its number of words and the runs that occur in a template."""
    rough = HashFilter.of(known)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                words = Words(batch["text"][low:high])
                hashes, at, length = words.grams(GRAM)
                hit = np.flatnonzero(rough.passes(hashes))
                hit = hit[np.isin(hashes[hit], known)]
                rows = words.row_of(at[hit])
                found = pa.StructArray.from_arrays(
                    [pa.array(hashes[hit].view(np.int64)), pa.array(at[hit] - words.first[rows], pa.int64()),
                     pa.array([words.text(a, n) for a, n in zip(at[hit], length[hit])], pa.string())],
                    ["gram", "at", "words"])
                bounds = np.searchsorted(rows, np.arange(high - low + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], pa.array(np.diff(words.first), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)], ["doc_id", "n_words", "found"])

    return match


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  coverage: float = 0.8, drift: int = 4) -> DataFrame:
    """Licence statements in each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word
    (smallest and largest start of one, in words from 0; null without any),
    base_labels, labels (those of notices too) and score (the largest share of a
    template found: 1 for a phrase). A notice counts when the runs found of it, on
    diagonals at most ``drift`` words apart, hold its words in brackets and at least
    ``coverage`` of all its words. Null and empty
    texts have no words and no labels; repeated rows stay repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    templates, known = [], []
    for number, (label, phrase) in enumerate([*phrases, *notices]):
        hashes, texts = _grams_of(phrase)
        known.append(hashes)
        exact = number < len(phrases)
        needed = list(range(len(texts))) if exact else _named(phrase)
        templates += [(int(h), text, number, position, _count(phrase), label, exact, needed)
                      for position, (h, text) in enumerate(zip(hashes.view(np.int64), texts))]
    if len(templates) > MOST_TEMPLATE_GRAMS:
        raise ValueError(f"templates have {len(templates)} word runs; at most {MOST_TEMPLATE_GRAMS} are supported")
    positions = F.broadcast(spark.createDataFrame(
        templates, "template_gram long, template_words string, template int, position int, size int, label string, exact boolean, "
                   "needed array<int>"))

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = texts.mapInArrow(_matcher(np.unique(np.concatenate(known))),
                               "doc_id long, n_words long, found array<struct<gram: long, at: long, words: string>>")
    # Numbers the rows, so that those with the same id stay apart.
    row = ["row", "doc_id", "n_words"]
    runs = scanned.withColumn("row", F.monotonically_increasing_id()).select(*row, F.inline_outer("found"))
    votes = (runs.join(positions, (F.col("gram") == F.col("template_gram")) & (F.col("words") == F.col("template_words")), "left")
             .groupBy(*row, "template", "size", "label", "exact", "needed", (F.col("at") - F.col("position")).alias("diagonal"))
             .agg(F.collect_set("position").alias("matched")))

    nearby = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(nearby) > drift), F.lit(True))
    spans = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(nearby))
             .groupBy(*row, "template", "size", "label", "exact", "needed", "span")
             .agg(F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("matched"))).alias("matched")))
    covered = F.array_distinct(F.flatten(F.transform("matched", lambda p: F.sequence(p, p + GRAM - 1))))
    spans = spans.withColumn("share", F.least(F.size(covered), F.col("size")) / F.col("size"))
    share, named = F.col("share"), F.size(F.array_except("needed", "matched")) == 0
    base = F.col("exact") & named
    other = ~F.col("exact") & named & (share >= coverage)
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    start = F.when(base, F.col("start"))
    return (spans.groupBy(*row)
            .agg(F.count_if(base).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
                 names(base).alias("base_labels"), names(base | other).alias("labels"),
                 F.coalesce(F.max(F.when(base | other, share)), F.lit(0.0)).alias("score"))
            .drop("row"))
