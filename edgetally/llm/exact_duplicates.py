"""Exact duplicates: one survivor per group of equal texts.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty. Rows are grouped by a 128-bit content hash and, inside a
hash group, by the text itself, so two texts that share a hash stay apart.
Map-side aggregation leaves one row per text and task, so a text that a third
of all rows carry never meets in one task. Groups are stored before rows are
matched with them, because Spark splits a hot text's rows over several tasks only
in a join of plain inputs.

Defined cases: a null id never survives beside a real one; rows that repeat
both id and text are one document and share their result; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import ascii_lower, stored

_KEYS = ["_content_hash", "text_sha256"]


def _with_digests(docs: DataFrame, id_col: str, text_col: str, *others: Column) -> DataFrame:
    """Id, normal text, its digests and ``others``; no column keeps a name of the table's own."""
    normal = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.col(id_col).alias("id"), normal.alias("_normal"), *others).withColumns(
        {"_content_hash": F.unhex(F.md5("_normal")), "text_sha256": F.sha2("_normal", 256)}
    )


def _text_groups(hashed: DataFrame) -> DataFrame:
    """One row per distinct text: its survivor and size.

    The text is a grouping key, which compares bytes within a hash group. The
    later join needs no text: it uses the hash and the SHA-256 digest, and the
    job stops in the event that two different texts agree in both.
    """
    texts = hashed.groupBy(*_KEYS, "_normal").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return (
        texts.groupBy(*_KEYS)
        .agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count(F.lit(1)).alias("_texts"),
        )
        .withColumn(
            "group_size",
            F.when(F.col("_texts") == 1, F.col("group_size")).otherwise(
                F.raise_error(F.lit("two texts share both digests")).cast("long")
            ),
        )
        .drop("_texts")
    )


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, keep_id, group_size, kept and text_sha256.

    The row with the largest id of a group of equal texts stays.
    """
    hashed = _with_digests(docs, id_col, text_col)
    groups = stored(_text_groups(hashed), "text-groups")
    return (
        hashed.select("id", *_KEYS)
        .join(groups, _KEYS)
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The surviving rows with all their columns; repeated rows leave one.

    Rows are matched to their group on digests and id together, so a hot text
    spreads over the tasks by its ids.
    """
    key = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("key")
    survivors = _text_groups(_with_digests(docs, id_col, text_col)).select(*_KEYS, key("keep_id"))
    rows = _with_digests(docs, id_col, text_col, F.struct("*").alias("row")).select(*_KEYS, key("id"), "row")
    return rows.join(survivors, [*_KEYS, "key"]).dropDuplicates([*_KEYS, "key"]).select("row.*")
