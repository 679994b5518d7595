"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

A text's features are its distinct words and their 5-letter beginnings, which
catch inflected forms. One weight per feature serves all ordered thresholds:
P(severity > g) = sigmoid(w·x - b_g) with b_0 < b_1 < ... The expected
severity is the sum of these probabilities.

Labels only say whether a text is toxic. Grades come from the sample itself:
toxic texts whose share of telling words (found mostly in toxic texts) is
above the median are severe (2), the others moderate (1), clean texts 0.

Defined cases: a null or empty text has no features and the severity that the
thresholds alone give; without toxic labels every severity is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import columns

STEM = 5
_WORD = re.compile(r"\w+")


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word and, if it is longer, of its beginning."""
    whole = zlib.crc32(word.encode("utf-8", "surrogatepass"))
    if len(word) <= STEM:
        return (whole,)
    return whole, zlib.crc32(b"^" + word[:STEM].encode("utf-8", "surrogatepass"))


def text_features(text: str | None) -> np.ndarray:
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.array([h for w in words for h in word_features(w)], np.int64))


@dataclass
class SeverityModel:
    """Weights by feature hash, and the ordered thresholds."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def exceeding(self, scores: np.ndarray) -> np.ndarray:
        """P(severity > g) for every score and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_ordinal(
    rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_features: int, rounds: int = 600, penalty: float = 2e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds by proximal gradient descent.

    ``rows`` and ``features`` list the non-zero places of a 0/1 matrix. The
    L1 penalty leaves few weights.
    """
    n, steps = len(grades), int(grades.max())
    weights, cuts = np.zeros(n_features), np.linspace(1, 2, steps)
    above = grades[:, None] > np.arange(steps)[None, :]
    for _ in range(rounds):
        scores = np.bincount(rows, weights[features], minlength=n)
        chance = 1 / (1 + np.exp(np.clip(cuts[None, :] - scores[:, None], -50, 50)))
        # Sum of the cumulative log losses, a convex bound with shared weights.
        error = (chance - above) / n
        step = np.bincount(features, error.sum(axis=1)[rows], minlength=n_features)
        weights -= 4 * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 4 * penalty, 0)
        cuts = np.sort(cuts + 4 * error.sum(axis=0))
    return weights, cuts


def _collected_features(docs: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, toxic in columns(batches, "text", "toxic"):
            yield pa.RecordBatch.from_arrays(
                [pa.array([text_features(t) for t in texts], pa.list_(pa.int64())), pa.array(toxic, pa.int32())],
                names=["features", "toxic"],
            )

    table = docs.select("text", "toxic").mapInArrow(extract, "features array<bigint>, toxic int").toArrow()
    return (
        [np.asarray(x.values) for x in table.column("features")],
        table.column("toxic").to_numpy().astype(np.int64),
    )


def fit_severity(docs: DataFrame, labels: DataFrame, sample_per_class: int = 2000) -> SeverityModel:
    """Fit on about ``sample_per_class`` toxic and as many clean labelled documents.

    The sample of labels is bounded, so it is broadcast to the documents.
    """
    labels = labels.filter("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    nothing = SeverityModel({}, np.array([50.0]))
    if not sizes.get(1) or not sizes.get(0):
        return nothing
    sample = labels.sampleBy("toxic", {k: min(1.0, sample_per_class / n) for k, n in sizes.items()}, seed=5)
    found, toxic = _collected_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    if not toxic.any() or toxic.all():
        return nothing
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    hashes, features = np.unique(np.concatenate(found), return_inverse=True)
    in_toxic = np.bincount(features, toxic[rows], minlength=len(hashes))
    in_clean = np.bincount(features, 1 - toxic[rows], minlength=len(hashes))
    # Features far more common in one class; the rest say nothing.
    rate = (in_toxic + 0.5) / (toxic.sum() + 1) / ((in_clean + 0.5) / ((1 - toxic).sum() + 1))
    telling = (in_toxic >= 3) & (rate >= 5)
    if not telling.any():
        return nothing
    kept = telling[features]
    rows, features = rows[kept], (np.cumsum(telling) - 1)[features[kept]]
    share = np.bincount(rows, minlength=len(found)) / np.array([max(1, len(x)) for x in found])
    severe = share > np.median(share[toxic == 1])
    weights, cuts = fit_ordinal(rows, features, toxic * (1 + severe), int(telling.sum()))
    return SeverityModel({int(h): float(w) for h, w in zip(hashes[telling], weights) if w}, cuts)


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per row: doc_id, expected_severity, severity (the likeliest side of each threshold) and toxic."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = model.weights, {}
        for ids, texts in columns(batches, "doc_id", "text"):
            scores = []
            for text in texts:
                words = set(_WORD.findall((text or "").lower()))
                hits = set()
                for word in words:
                    found = known.get(word)
                    if found is None:
                        if len(known) > 400_000:
                            known.clear()
                        found = known[word] = tuple(h for h in word_features(word) if h in weights)
                    if found:
                        hits.update(found)
                scores.append(sum(weights[h] for h in hits))
            chances = model.exceeding(np.array(scores, float))
            severity = (chances > 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(chances.sum(axis=1)),
                    pa.array(severity, pa.int32()),
                    pa.array(severity > 0),
                ],
                names=["doc_id", "expected_severity", "severity", "toxic"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, expected_severity double, severity int, toxic boolean"
    )
