"""License notices in texts, in built-in Spark functions only.

Two ways lead to a label. Phrases count wherever their words stand one after
another. Templates of notices are matched as sets: a block of text bears a
template's label when it holds at least 90 % of the template's distinct words,
whatever their order. Blocks are lines and sentences and, for notices that are
wrapped or hold abbreviations, the words around each rare word of a template.
A block may bear several labels; a template gives none where another one
explains the same words better, as the Lesser GPL does with those of the GPL.

The second is an exact set-similarity join. Words are ordered from globally
rare to frequent. To reach the threshold, a block must hold one of a
template's rarest words (its prefix), must have enough words (length filter),
and must have enough words left behind the first shared one (positional
filter); only then are the sets compared.

Words are runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z lower-cased. A null text is empty. Repeated rows each get
their result.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import ascii_lower, stored

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3"),
    ("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "Licensed under the GNU Affero General Public License, version 3"),
    ("gpl-2", "Licensed under the GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("gpl-2", "GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("lgpl-3", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3"),
    ("agpl-3", "GNU Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("lgpl-3", "SPDX-License-Identifier: LGPL-3.0"),
    ("agpl-3", "SPDX-License-Identifier: AGPL-3.0"),
    ("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("mpl-2", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
)
CONTAINMENT_PERCENT = 90
# Words on either side of a rare word that may belong to its notice; the longest template has 16.
REACH = 20

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words_line(text: Column) -> Column:
    """The text's words with one space before, between and behind them."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(text, _NOT_WORD, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _template_words(notice: str) -> set[str]:
    return set(re.findall(r"[a-z0-9]+", notice.lower()))


def word_ranks(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """Ranks of the given words from rare to frequent, by documents that hold them."""
    found = F.array_intersect(F.split(F.lower(_words_line(F.col("text"))), " "), F.array(*map(F.lit, sorted(words))))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}
    return {w: i for i, w in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}


def _needed(size: int) -> int:
    """Words of a template of this size that a block must hold."""
    return math.ceil(CONTAINMENT_PERCENT * size / 100)


def _prefix_index(ranks: dict[str, int]) -> list[tuple[str, int, str, int, list[str]]]:
    """``(word, place, label, needed, words)`` for each template's prefix words."""
    rows = []
    for label, notice in TEMPLATES:
        words = sorted(_template_words(notice), key=ranks.__getitem__)
        needed = _needed(len(words))
        rows += [(word, place, label, needed, words) for place, word in enumerate(words[: len(words) - needed + 1])]
    return rows


def _phrase_figures(line: Column) -> Column:
    """Places, first and last start (in words) and labels of the phrases in a line of words."""
    wide = F.replace(line, F.lit(" "), F.lit("  "))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        narrow, doubled = f" {phrase} ", "  ".join(["", *phrase.split(), ""])[1:-1]
        found = F.contains(line, F.lit(narrow))
        counts.append((F.length(wide) - F.length(F.replace(wide, F.lit(doubled), F.lit("")))) / len(doubled))
        before = F.substring_index(line, narrow, 1)
        behind = F.substring_index(line, narrow, -1)
        firsts.append(F.when(found, _spaces(before)))
        lasts.append(F.when(found, _spaces(line) - _spaces(behind) - len(phrase.split()) - 1))
        labels.append(F.when(found, F.lit(label)))
    return F.struct(
        reduce(lambda a, b: a + b, counts).cast("long").alias("n"),
        F.array_min(F.array(*firsts)).cast("long").alias("first"),
        F.array_max(F.array(*lasts)).cast("long").alias("last"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("labels"),
    )


def _surroundings(line: Column, rare: list[str]) -> Column:
    """The words around each rare word in a line of words, whatever breaks lie between."""

    def around(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
        return F.transform(
            places,
            lambda i: F.array_join(F.slice(words, F.greatest(i - REACH, F.lit(0)) + 1, F.least(i, F.lit(REACH)) + REACH + 1), " "),
        )

    return F.flatten(F.transform(F.array(F.split(F.btrim(ascii_lower(line)), " ")), around))


def _unexplained(matches: Column) -> Column:
    """The matches of a block without those whose words another match explains better.

    A notice that also stands on its own has its words more often than the
    other one has its own.
    """

    def better(a: Column, b: Column) -> Column:
        more = F.size(b["shared"]) > F.size(a["shared"])
        closer = (F.size(b["shared"]) == F.size(a["shared"])) & (b["share"] > a["share"])
        return (F.size(F.array_except(a["shared"], b["shared"])) == 0) & (a["times"] <= b["times"]) & (more | closer)

    return F.filter(matches, lambda a: ~F.exists(matches, lambda b: better(a, b)))


def _matched_blocks(rows: DataFrame, index: list[tuple]) -> DataFrame:
    """Per row number: the templates' labels that its blocks bear, and the best containment."""
    spark = rows.sparkSession
    # A few rows for each template, whatever the size of the corpus.
    prefixes = F.broadcast(
        spark.createDataFrame(index, "word string, place int, label string, needed int, template array<string>")
    )
    rare = F.array(*map(F.lit, sorted({row[0] for row in index})))
    blocks = (
        rows.select("row", F.posexplode("blocks").alias("place_in_text", "block"))
        .select("row", "place_in_text", F.split(F.btrim(_words_line(ascii_lower(F.col("block")))), " ").alias("all"))
        .withColumn("words", F.array_distinct("all"))
    )
    left = F.size("template") - F.col("place")
    times = F.array_min(F.transform("shared", lambda w: F.size(F.filter("all", lambda x: x == w))))
    match = F.struct((F.size("shared") / F.size("template")).alias("share"), "label", "shared", times.alias("times"))
    return (
        blocks.select("*", F.explode(F.array_intersect("words", rare)).alias("word"))
        .join(prefixes, "word")
        .filter((F.size("words") >= F.col("needed")) & (left >= F.col("needed")))
        .withColumn("shared", F.array_intersect("words", "template"))
        .filter(F.size("shared") >= F.col("needed"))
        .groupBy("row", "place_in_text")
        .agg(F.collect_set(match).alias("matches"))
        .select("row", F.explode(_unexplained(F.col("matches"))).alias("match"))
        .groupBy("row")
        .agg(F.collect_set("match.label").alias("found"), F.max("match.share").alias("best"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row: n_words, phrase figures, labels and score.

    ``score`` is 1 where a phrase stands, else the highest containment of a
    matched template, else 0.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = _prefix_index(word_ranks(docs, set().union(*(_template_words(t) for _, t in TEMPLATES))))
    rare_words = sorted({row[0] for row in index})
    rare = "|".join(rare_words)
    line = F.col("line")
    lined = docs.select("doc_id", "text", _words_line(F.col("text")).alias("line"))
    has_phrase = line.rlike(f"(?i) (?:{'|'.join(PHRASES)}) ")
    has_rare = F.col("text").rlike(f"(?i)(?<![0-9a-z])(?:{rare})(?![0-9a-z])")
    blocks = F.filter(
        F.split("text", r"\n|(?<=[.!?;]) "), lambda b: b.rlike(f"(?i)(?<![0-9a-z])(?:{rare})(?![0-9a-z])")
    )
    rows = stored(
        lined.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.when(line == "  ", 0).otherwise(_spaces(line) - 1).cast("long").alias("n_words"),
            F.when(has_phrase, _phrase_figures(ascii_lower(line))).alias("phrases"),
            F.when(has_rare, F.array_distinct(F.concat(blocks, _surroundings(line, rare_words)))).alias("blocks"),
        ),
        "license-blocks",
    )
    base_labels = F.coalesce(F.col("phrases.labels"), F.array().cast("array<string>"))
    found = F.coalesce("found", F.array().cast("array<string>"))
    return rows.join(_matched_blocks(rows, index), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("phrases.n", F.lit(0)).cast("long").alias("n_base"),
        F.col("phrases.first").alias("first_word"),
        F.col("phrases.last").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, found)), ",").alias("labels"),
        F.when(F.col("phrases").isNotNull(), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
