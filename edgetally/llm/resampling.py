"""Draw the documents that look most like a target collection.

Texts are bags of hashed word runs. A run's gain is how much likelier its bucket
is in the target than in the whole corpus, and a document's weight is the mean
gain of its runs. The draw without replacement adds noise of the Gumbel
distribution to each weight and takes the highest sums; the noise comes from a
hash of the id, so a document's score depends on nothing but the counts.

Words are found on UTF-8 bytes: a table of 256 bytes lower-cases A-Z and blanks
whatever separates words, and the checksum of a run continues that of the run
without its last word. Only counts by bucket reach the driver.

Defined cases: a null text and one without words have no runs and weight 0; a
null id counts as empty in the noise; repeated rows are drawn separately, equal
scores go to the smaller id; an empty table gives no rows, and an empty target
makes rare buckets worth more.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import columns, stored, utf8
from edgetally.operators.ranking import with_position

# Digits, letters and all bytes of characters beyond ASCII belong to words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Different runs that a task counts before it adds them to its buckets.
_HELD = 500_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased."""
    return utf8(text).translate(_WORD_BYTES).split()


def run_checksums(words: list[bytes], longest: int) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``longest`` words joined by a space."""
    sums = [zlib.crc32(word) for word in words]
    yield from sums
    for length in range(2, longest + 1):
        sums = [zlib.crc32(word, zlib.crc32(b" ", before)) for before, word in zip(sums, words[length - 1 :])]
        yield from sums


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """Runs in each bucket over all rows' ``text``; one number a bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = Counter(), Counter()

        def fold() -> None:
            for checksum, n in held.items():
                found[checksum % buckets] += n
            held.clear()

        for batch in batches:
            for text in batch.column(0):
                held.update(run_checksums(words_of(text.as_py()), longest))
                if len(held) > _HELD:
                    fold()
        fold()
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], names=["bucket", "n"]
        )

    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log of how much likelier each bucket is in the target, add-one smoothed."""
    buckets = len(corpus)
    all_corpus, all_target = float(sum(corpus) + buckets), float(sum(target) + buckets)
    return [
        math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
        for s, t in zip(corpus, target)
    ]


def gumbel_noise(seed: str, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variable that the seed and the id determine."""
    number = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: list[int], longest: int, seed: str) -> DataFrame:
    """Per row: doc_id, n_words, n_features, weight and score."""
    buckets = len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                runs = Counter(run_checksums(words, longest))
                total = runs.total()
                weight = sum(n * gains[checksum % buckets] for checksum, n in runs.items()) // max(total, 1)
                rows.append((doc_id, len(words), total, weight, weight + gumbel_noise(seed, doc_id)))
            arrays = [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    fewest_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: str = "2024",
) -> DataFrame:
    """Every row's weight and score, and the rank of those drawn.

    ``percent`` of the documents with at least ``fewest_words`` words are drawn;
    the others have no rank. ``target`` has a column ``text``.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(weigh(docs, gains, longest, seed), "resampling")
    eligible = F.col("n_words") >= fewest_words
    drawn = percent * scored.filter(eligible).count() // 100
    placed = with_position(scored, [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc()], "rank", "long")
    return placed.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
