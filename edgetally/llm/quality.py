"""Quality rules for texts, in built-in Spark functions only.

Plain figures: words, symbols, repeated lines and words in repeated 3-word
windows. A text with under 50 words, or with over half of its words in
repeated windows, fails.

Distribution rule: two histograms of a text, one over classes of characters
and one over the most frequent words of a language, are compared with the same
histograms of the whole language by Jensen-Shannon distance (0 to 1). A text
stays when it is near some language in both histograms. Short texts have
unsteady histograms, so texts under a minimum length are not judged, and the
distance allowed in common words shrinks with the root of the length.

The frequent words and both references of a language come from all documents
with its ``lang`` label. Defined cases: a null text has no words; a table
without labels has no references and rejects nothing by distance; words of
equal frequency are taken in alphabetical order; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.text import stored

_WHITE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
JUDGED_WORDS = 100
# Frequent words that stand for a language.
COMMON_WORDS = 12
# Set between labelled good and bad texts: the good ones reach 0.23 in character
# classes and, in common words, 0.17 + 0.7 / sqrt(words).
MAX_CLASS_DISTANCE = 0.28
WORD_DISTANCE, WORD_DISTANCE_SPREAD = 0.17, 1.16


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _covered_words(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more.

    Sorting puts equal windows side by side, each with its place in the text.
    """

    def covered(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["hash"] == F.get(ordered, i)["hash"], F.lit(False))
        repeated = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return _bound(F.sort_array(F.transform(repeated, lambda x: x["place"])), widths)

    def widths(places: Column) -> Column:
        gaps = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    return _bound(F.sort_array(placed), covered)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in 3-word windows found twice or more in the array."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _bound(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h)).otherwise(F.lit(0).cast("long")),
    )


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_WHITE}]+"))


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The most frequent words, of those with a letter, of each labelled language."""
    labelled = docs.filter("lang is not null and text is not null")
    words = labelled.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.col("count").desc(), "word")
    counts = words.groupBy("lang", "word").count().filter(F.col("word").rlike(r"\p{L}"))
    top = counts.withColumn("rank", F.row_number().over(order))
    found: dict[str, list[str]] = {}
    for row in top.filter(F.col("rank") <= COMMON_WORDS).orderBy("lang", "rank").collect():
        found.setdefault(row.lang, []).append(row.word)
    return found


def _counts_of(common: list[str], words: Column) -> Column:
    """How often each of the common words occurs."""

    def counted(joined: Column) -> Column:
        size = F.length(joined)
        return F.array(
            *(
                ((size - F.length(F.replace(joined, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("long")
                for w in common
            )
        ).cast("array<long>")

    hits = F.filter(words, lambda w: w.isin(common))
    return _bound(F.concat(F.lit(" "), F.array_join(hits, "  "), F.lit(" ")), counted)


def quality_features(docs: DataFrame, common: list[str]) -> DataFrame:
    """Per row: doc_id, lang, the plain figures, character classes and counts of the common words."""
    base = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    split = base.select(
        "doc_id",
        "lang",
        F.length("text").alias("_chars"),
        (F.octet_length("text") - F.length("text")).alias("_wide"),
        # All that is neither a lower-case ASCII letter, nor white space, nor beyond ASCII.
        F.regexp_replace("text", r"[a-z\s\x0B\x80-\x{10FFFF}]+", "").alias("_rest"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(_WHITE))) > 0).alias("_lines"),
        _words(F.col("text")).alias("_words"),
    )
    words, rest = F.col("_words"), F.col("_rest")
    counted = split.select(
        "doc_id",
        "lang",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(rest) - F.length(_without(rest, _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words"),
        (F.length(rest) - F.length(_without(rest, _DIGITS))).cast("long").alias("_digits"),
        (F.length(rest) - F.length(_without(rest, _UPPER))).cast("long").alias("_upper"),
        F.length(rest).cast("long").alias("_marks"),
        F.col("_wide").cast("long").alias("_wide"),
        F.col("_chars").cast("long").alias("_chars"),
        _counts_of(common, words).alias("common"),
    )
    return counted.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.array(
            F.col("_chars") - F.col("word_chars"),
            "n_symbols",
            "_digits",
            "_upper",
            F.col("_marks") - F.col("n_symbols") - F.col("_digits") - F.col("_upper"),
            "_wide",
            F.greatest(F.col("word_chars") - F.col("_marks") - F.col("_wide"), F.lit(0)),
        ).alias("classes"),
        "common",
    )


def jensen_shannon(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, so 0 to 1) of two histograms given as shares.

    Bins that are empty on the left add half their share on the right; only
    the others need logarithms.
    """

    def term(p: Column, q: float) -> Column:
        if not q:
            return p
        return F.when(p == 0, F.lit(q)).otherwise(p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q)))

    terms = [term(p, q) for p, q in zip(shares, reference)]
    return F.sqrt(F.greatest(reduce(lambda a, b: a + b, terms) / 2, F.lit(0.0)))


def _sum(values: list) -> Column:
    return reduce(lambda a, b: a + b, values)


def _distances(features: DataFrame, words: dict[str, list[str]], common: list[str], allowed: Column) -> Column:
    """Both distances to the language that a text fits best, with their larger share of what is allowed."""
    classes = [F.col("classes")[i] for i in range(7)]
    counts = [F.col("common")[i] for i in range(len(common))]
    sums = features.filter("lang is not null").groupBy("lang").agg(
        F.sum("n_words"), *(F.sum(c) for c in (*classes, *counts))
    )
    fits = []
    for lang, n_words, *row in sums.collect():
        if not n_words:
            continue
        characters, own = row[:7], [common.index(w) for w in words[lang]]
        held = [row[7 + i] for i in own]
        class_distance = jensen_shannon([c / _sum(classes) for c in classes], [x / sum(characters) for x in characters])
        word_distance = jensen_shannon(
            [c / F.col("n_words") for c in (*(counts[i] for i in own), F.col("n_words") - _sum([counts[i] for i in own]))],
            [x / n_words for x in (*held, n_words - sum(held))],
        )
        fits.append(
            _bound(
                F.struct(class_distance.alias("classes"), word_distance.alias("words")),
                lambda d: F.struct(
                    F.greatest(d["classes"] / MAX_CLASS_DISTANCE, d["words"] / allowed).alias("used"),
                    d["classes"].alias("classes"),
                    d["words"].alias("words"),
                ),
            )
        )
    none = F.struct(*(F.lit(0.0).alias(name) for name in ("used", "classes", "words")))
    return F.array_min(F.array(*fits or [none]))


def score_quality(docs: DataFrame) -> DataFrame:
    """Per row: the plain figures, base_failed, kept and both distances."""
    words = common_words(docs)
    common = sorted({w for own in words.values() for w in own})
    features = stored(quality_features(docs, common), "quality-features")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    allowed = WORD_DISTANCE + WORD_DISTANCE_SPREAD / F.sqrt("n_words")
    nearest = F.when(F.col("n_words") >= JUDGED_WORDS, _distances(features, words, common, allowed))
    return features.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        nearest.alias("_nearest"),
    ).select(
        "*",
        F.col("_nearest.classes").alias("class_distance"),
        F.col("_nearest.words").alias("word_distance"),
        (~F.col("base_failed") & ~F.coalesce(F.col("_nearest.used") > 1, F.lit(False))).alias("kept"),
    ).drop("_nearest")
