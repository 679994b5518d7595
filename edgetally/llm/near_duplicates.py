"""Near-duplicates: documents linked by the similarity of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles is at least 0.75; linked documents form components.

1. One pass over the texts gives each document a digest of its shingle set,
   128 MinHash samples and an odd sketch: each sample flips one bit of a
   256-bit bitmap, so the population count of two bitmaps' XOR estimates how
   many samples differ (Mitzenmacher, Pagh, Pham, "Efficient estimation for
   high similarities using odd sketches", 2014).
2. Documents with equal sets are one class and take part once.
3. Samples are banded in fours. Every member of a bucket is compared with the
   bucket's oldest class only. Candidates whose sketches rule out the
   similarity are dropped; the rest are confirmed on their full sets.
4. In buckets whose members are still in different components, members
   outside the largest one are first tried with a few hubs. Those that stay
   apart are compared across components where they share one of their rarest
   shingles, which every pair at the threshold does. So no candidate link
   between components is lost, although a large group never emits all its
   pairs.

A pair at similarity 0.75 shares no band with a probability of 5 in a
million, and its sketches rule it out with one of 0.5 in a million; both are
less for more similar pairs.

Defined cases: a text that is null, empty or only white space has an empty
set and is linked with nothing; repeated rows share a class; rows of one id
with different texts are told apart by their sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.components import connected_components
from edgetally.llm.shingles import mix, shingle_set
from edgetally.llm.text import ascii_lower_bytes, columns, stored

SAMPLES, BAND_ROWS, SKETCH_BITS = 128, 4, 256
BANDS = SAMPLES // BAND_ROWS
SIMILARITY_PERCENT = 75
# Sketches estimate a similarity with a standard error of about 0.05 here;
# candidates more than 0.3 below the threshold are dropped unconfirmed. That
# loses a tenth as many pairs at the threshold as the bands do.
ESTIMATE_MARGIN = 0.3
# Members that every class of an open bucket is tried with before all others.
HUBS = 8

_SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
_SIGNATURES = (
    "doc_id long, text_hash long, set_id binary, n_shingles long, bands array<long>, "
    + ", ".join(f"{name} long" for name in _SKETCH)
)
_MULTIPLIERS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SALTS = mix(np.arange(1001, 1001 + SAMPLES, dtype=np.uint64))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest image of a non-empty set under each of the hash functions."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), 2048):
        part = folded[start : start + 2048]
        np.minimum(lowest, (_MULTIPLIERS[:, None] * part[None, :]).min(axis=1), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold MinHash samples into a bitmap of parities, as signed 64-bit words."""
    places = (mix(samples.astype(np.uint64) + _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    parities = (np.bincount(places, minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(parities).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = _SALTS[:BANDS].copy()
    for row in samples.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys + row.astype(np.uint64))
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, hashes in columns(batches, "doc_id", "text", "text_hash"):
        rows = []
        for text in texts:
            found = shingle_set(ascii_lower_bytes(text))
            if not len(found):
                rows.append((None, 0, None, *[None] * len(_SKETCH)))
                continue
            samples = min_hashes(found)
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            rows.append((digest, len(found), band_keys(samples), *odd_sketch(samples).tolist()))
        set_id, n, bands, *sketch = zip(*rows) if rows else [()] * (3 + len(_SKETCH))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(hashes, pa.int64()),
                pa.array(set_id, pa.binary()),
                pa.array(n, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
                *(pa.array(x, pa.int64()) for x in sketch),
            ],
            names=["doc_id", "text_hash", "set_id", "n_shingles", "bands", *_SKETCH],
        )


def signatures(docs: DataFrame) -> DataFrame:
    """Set digest, set size, band keys and odd sketch of every document."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")
    ).mapInArrow(_sign, _SIGNATURES)


def _may_be_similar(a: str, b: str) -> Column:
    """Whether the sketches of two rows leave the similarity possible."""
    counts = [F.bit_count(F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))) for name in _SKETCH]
    return sum(counts[1:], counts[0]) <= _most_differing_bits(SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN)


def _most_differing_bits(similarity: float) -> int:
    """Expected XOR population count of two sketches at this similarity."""
    flips = 2 * SAMPLES * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nums, set_ids, texts in columns(batches, "num", "set_id", "text"):
        kept, sets = [], []
        for num, set_id, text in zip(nums, set_ids, texts):
            found = shingle_set(ascii_lower_bytes(text))
            # An id may belong to several texts; only one has this set.
            if hashlib.blake2b(found.tobytes(), digest_size=16).digest() == set_id:
                kept.append(num)
                sets.append(found.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["num", "shingles"]
        )


def _full_sets(docs: DataFrame, classes: DataFrame, members: DataFrame) -> DataFrame:
    """``(num, shingles)`` of every class that shares a bucket, from one pass over the texts."""
    needed = classes.select("num", "doc_id", "set_id").join(members.select("num").distinct(), "num")
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(needed, "doc_id")
        .select("num", "set_id", "text")
        .mapInArrow(_sets, "num long, shingles array<long>")
        .dropDuplicates(["num"])
    )


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The candidate pairs ``(low, high)`` that their sketches don't rule out."""
    sketches = classes.select("num", *_SKETCH)
    return (
        pairs.join(sketches.alias("a"), F.col("low") == F.col("a.num"))
        .join(sketches.alias("b"), F.col("high") == F.col("b.num"))
        .filter(_may_be_similar("a", "b"))
        .select("low", "high")
    )


def _confirmed(likely: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs ``(low, high)`` whose full sets meet the threshold."""
    shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    total = F.size("a.shingles") + F.size("b.shingles") - shared
    return (
        likely.join(sets.alias("a"), F.col("low") == F.col("a.num"))
        .join(sets.alias("b"), F.col("high") == F.col("b.num"))
        .filter(100 * shared >= SIMILARITY_PERCENT * total)
        .select("low", "high")
    )


def _spanning(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of buckets that span components, with their ``root`` and the bucket's ``main`` one.

    Both sides of every join on buckets are written first, so that Spark can
    split the members of a hot bucket over several tasks.
    """
    placed = members.join(roots.withColumnRenamed("node", "num"), "num", "left").withColumn(
        "root", F.coalesce("root", "num")
    )
    main = (
        placed.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("root", "count").alias("main"), F.count(F.lit(1)).alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    return stored(placed.join(stored(main, "near-duplicate-main"), "bucket"), "near-duplicate-spanning")


def _across(spanning: DataFrame, others: DataFrame, where: Column | None = None) -> DataFrame:
    """Likely pairs of members outside their bucket's largest component with ``others`` of the bucket.

    The sketches are compared within the join, so pairs that they rule out are
    never written.
    """
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root"))
    apart = apart if where is None else apart & where
    return (
        spanning.filter("root != main")
        .alias("x")
        .join(others.alias("y"), apart & _may_be_similar("x", "y"))
        .select(F.least("x.num", "y.num").alias("low"), F.greatest("x.num", "y.num").alias("high"))
        .distinct()
    )


def _hub_pairs(members: DataFrame, roots: DataFrame, classes: DataFrame) -> DataFrame:
    """Members outside their bucket's largest component, each with a few of the others."""
    spanning = _spanning(members, roots).join(classes.select("num", *_SKETCH), "num")
    hubs = spanning.groupBy("bucket", F.pmod("num", F.lit(HUBS))).agg(
        *(F.min_by(name, "num").alias(name) for name in ("root", *_SKETCH)), F.min("num").alias("num")
    )
    return _across(spanning, stored(hubs, "near-duplicate-hubs"))


def _rare_pairs(members: DataFrame, roots: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of different components that share one of their rarest shingles."""
    rare = _rare_shingles(_spanning(members, roots), sets)
    spanning = _spanning(rare, roots).join(classes.select("num", *_SKETCH), "num")
    return _across(spanning, spanning, _may_reach_threshold())


def _rare_shingles(spanning: DataFrame, sets: DataFrame) -> DataFrame:
    """The rarest shingles (as ``bucket``) of classes in buckets that span components.

    Two sets at the threshold must share one of their rarest shingles, as many
    as the larger part of the sets may differ in, plus one. Shingles that only
    one class has come first and match nothing. ``left`` counts a set's
    shingles from this one on, which bounds what two sets can share.
    """
    chosen = sets.join(spanning.select("num").distinct(), "num")
    held = chosen.select("num", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket"))
    holders = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    prefix = F.col("size") - F.ceil(SIMILARITY_PERCENT * F.col("size") / 100) + 1
    ranked = (
        held.join(stored(holders, "near-duplicate-holders"), "bucket")
        .groupBy("num", "size")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "bucket"))).alias("common"))
    )
    wanted = (prefix - (F.col("size") - F.size("common"))).cast("int")
    rare = (
        ranked.filter(wanted > 0)
        .select("num", "size", F.size("common").alias("n"), F.posexplode(F.slice("common", F.lit(1), wanted)))
        .select(F.col("col.bucket").alias("bucket"), "num", "size", (F.col("n") - F.col("pos")).alias("left"))
    )
    return stored(rare, "near-duplicate-rare-shingles")


def _may_reach_threshold() -> Column:
    """Whether two sets can still share enough from their common shingle on."""
    most = F.least("x.left", "y.left")
    return (100 + SIMILARITY_PERCENT) * most >= SIMILARITY_PERCENT * (F.col("x.size") + F.col("y.size"))


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links."""
    edges = roots.select(F.col("root").alias("low"), F.col("node").alias("high"))
    return connected_components(edges.unionByName(links))


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, itself
    included; the document that carries it is kept. ``text_hash`` tells rows
    of one id with different texts apart.
    """
    signed = stored(signatures(docs), "near-duplicate-signatures")
    first = [F.first(c).alias(c) for c in ("bands", *_SKETCH)]
    classes = stored(
        signed.filter("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *first)
        .withColumn("num", F.monotonically_increasing_id()),
        "near-duplicate-classes",
    )
    banded = classes.select("num", "doc_id", F.explode("bands").alias("bucket"))
    # Copies mostly come after their original, so the oldest member is the likeliest hub.
    centres = banded.groupBy("bucket").agg(F.min_by("num", "doc_id").alias("centre"), F.count(F.lit(1)).alias("size"))
    members = stored(
        banded.drop("doc_id").join(
            stored(centres.filter("size > 1").drop("size"), "near-duplicate-centres"), "bucket"
        ),
        "near-duplicate-buckets",
    )
    stars = (
        members.filter("centre != num")
        .select(F.least("centre", "num").alias("low"), F.greatest("centre", "num").alias("high"))
        .distinct()
    )
    sets = stored(_full_sets(docs, classes, members), "near-duplicate-sets")
    roots = connected_components(_confirmed(_likely(stars, classes), sets))
    roots = _joined(roots, _confirmed(_hub_pairs(members, roots, classes), sets))
    roots = _joined(roots, _confirmed(_rare_pairs(members, roots, classes, sets), sets))
    grouped = classes.join(roots.withColumnRenamed("node", "num"), "num", "left").select(
        "set_id", "doc_id", F.coalesce("root", "num").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "root").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.join(labels, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each component.

    Rows that repeat both id and text are one document; remove exact
    duplicates first to leave a single row of it.
    """
    dropped = mark_near_duplicates(docs).filter("not kept").select("doc_id", "text_hash").distinct()
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return keyed.join(dropped, ["doc_id", "text_hash"], "left_anti").select("row.*")
