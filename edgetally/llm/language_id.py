"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte trigrams weighted by TF-IDF and scaled to
unit length. Each language has a few centroids, found by spherical k-means
over a bounded sample of its labelled documents, so a language may hold
several kinds of text. A text gets the language of the centroid with the
highest cosine; one that is too far from its centroid is flagged as rejected
but keeps its nearest language. Long texts have higher cosines in any language,
so how far is too far is learned for each centroid and text length from the
labelled documents and their beginnings.

Defined cases: a text that is null or has no letter is ``und`` with score 0
and is rejected; of languages with equal cosines the first in the alphabet
wins; repeated rows get equal results; without labelled documents every text is
``und``, and no document is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import limit_batches, slices, utf8

UNDETERMINED = "und"
FEATURES = 4096
# Text lengths are told apart by the power of two of their different trigrams, so
# a text that repeats itself counts as the short one that it is. Where a
# centroid has too few labelled texts, those of its whole language count; a length
# with too few of these takes over the limit of the next shorter one.
LENGTHS, FEWEST_TEXTS = FEATURES.bit_length(), 20
# A text needs half the cosine that all but 1 % of the labelled ones reach, and
# at least the lowest one, under which a few words of any language fall.
LOW_QUANTILE, ALLOWED_SHARE, LOWEST_COSINE = 0.01, 0.5, 0.1
_LETTER = regex.compile(r"\p{L}")
# Bytes below 128 that are not letters all count as a space.
_TO_SPACE = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams of the whole lower-cased text."""
    data = np.frombuffer(b" " + utf8(text.lower()).translate(_TO_SPACE) + b" ", np.uint8).astype(np.uint32)
    grams = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    grams = grams[(data[1:-1] != 32) | (data[2:] != 32)]
    return np.bincount(grams >> np.uint32(20), minlength=FEATURES).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages, and the feature weights.

    ``limits`` has the lowest accepted cosine of each centroid and text length.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid of each row, and the cosine to it."""
        cosines = _unit(np.log1p(counts) * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, cosines[np.arange(len(best)), best]

    def accepts(self, counts: np.ndarray, best: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Whether each row is near enough to its centroid for its length."""
        return cosines >= self.limits[best, _length_class(counts)]


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def _lowest_cosines(texts: list[str], centres: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The lowest accepted cosine by centroid and length, from one language's texts and their beginnings."""
    found, cut = [], 8
    while whole := [t for t in texts if len(t) > cut // 2]:
        counts = np.stack([trigram_counts(t[:cut]) for t in whole])
        cosines = _unit(np.log1p(counts) * weights) @ centres.T
        found.append(np.stack([cosines.argmax(axis=1), _length_class(counts), cosines.max(axis=1)]))
        cut *= 2
    nearest, lengths, cosines = np.concatenate(found, axis=1) if found else np.zeros((3, 0))
    limits = np.zeros((len(centres), LENGTHS))
    for i in range(len(centres)):
        for length in range(LENGTHS):
            these = cosines[(nearest == i) & (lengths == length)]
            if len(these) < FEWEST_TEXTS:
                these = cosines[lengths == length]
            if len(these) >= FEWEST_TEXTS:
                limits[i, length] = ALLOWED_SHARE * np.quantile(these, LOW_QUANTILE)
            elif length:
                limits[i, length] = limits[i, length - 1]
    return np.maximum(limits, LOWEST_COSINE)


def _document_frequencies(group: pd.DataFrame) -> pd.DataFrame:
    present = np.zeros(FEATURES)
    for text in group["text"]:
        present += trigram_counts(text) > 0
    return pd.DataFrame({"lang": [group["lang"].iloc[0]], "n": [len(group)], "present": [present]})


def _spherical_means(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to k unit centroids; the first is the row nearest the mean, the next ones the farthest."""
    chosen = [int((rows @ rows.mean(axis=0)).argmax())]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(axis=1).argmin()))
    centres = rows[chosen]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        filled = [rows[nearest == i].mean(axis=0) for i in range(len(centres)) if (nearest == i).any()]
        centres = _unit(np.stack(filled))
    return centres


def fit_languages(labelled: DataFrame, sample_per_language: int = 600, centroids: int = 4) -> LanguageModel:
    """Fit on about ``sample_per_language`` labelled documents (text, lang) of each language.

    Each language is clustered in a task of its own; only centroids and
    feature frequencies reach the driver.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel(
            [], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros((0, LENGTHS))
        )
    shares = {r["lang"]: min(1.0, sample_per_language / r["count"]) for r in sizes}
    sample = labelled.sampleBy("lang", shares, seed=11)
    found = sample.groupBy("lang").applyInPandas(
        _document_frequencies, "lang string, n long, present array<double>"
    ).collect()
    n, present = sum(r["n"] for r in found), np.sum([r["present"] for r in found], axis=0)
    weights = (np.log((1 + n) / (1 + present)) + 0.1).astype(np.float32)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        rows = _unit(np.log1p(np.stack([trigram_counts(t) for t in group["text"]])) * weights)
        centres = _spherical_means(rows, centroids)
        limits = _lowest_cosines(list(group["text"]), centres, weights)
        return pd.DataFrame(
            {"lang": group["lang"].iloc[0], "centre": list(centres.astype(np.float64)), "limits": list(limits)}
        )

    rows = sorted(
        sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<double>, limits array<double>").collect(),
        key=lambda r: (r["lang"], r["centre"]),
    )
    return LanguageModel(
        [r["lang"] for r in rows],
        np.array([r["centre"] for r in rows], np.float32),
        weights,
        np.array([r["limits"] for r in rows]),
    )


def judge_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float], list[bool]]:
    """Language, score and whether it is rejected of each text."""
    languages, scores, rejected = [], [], []
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        known = [bool(model.languages and text and _LETTER.search(text)) for text in part]
        found = iter(())
        if any(known):
            counts = np.stack([trigram_counts(t) for t, k in zip(part, known) if k])
            best, cosine = model.nearest(counts)
            far = ~model.accepts(counts, best, cosine)
            found = zip([model.languages[i] for i in best], np.clip(cosine, 0, 1).tolist(), far.tolist())
        for k in known:
            language, score, too_far = next(found) if k else (UNDETERMINED, 0.0, True)
            languages.append(language)
            scores.append(score)
            rejected.append(too_far)
    return languages, scores, rejected


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` without their text, with lang_pred, score and rejected.

    ``score`` is the cosine to the nearest centroid; below that centroid's
    limit for the text's length a text is rejected.
    """
    kept = [c for c in docs.columns if c != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            languages, scores, rejected = judge_texts(batch.column(batch.schema.get_field_index("text")).to_pylist(), model)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept),
                 pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=[*kept, "lang_pred", "score", "rejected"],
            )

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes if c != "text"),
                        "lang_pred string, score double, rejected boolean"])
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, told by their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.filter(~held_out()))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents that are not rejected, with their columns as they were.

    Without labels to learn from, all documents stay.
    """
    limit_batches(docs.sparkSession)
    model = fit_on_documents(docs)
    if not model.languages:
        return docs

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            _, _, rejected = judge_texts(batch.column(batch.schema.get_field_index("text")).to_pylist(), model)
            yield batch.filter(pa.array([not r for r in rejected], pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)
