"""The corpus operators applied to stored tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm.exact_duplicates import mark_exact_duplicates
from edgetally.llm.filter_audit import audit_filter_orders, failed_filters
from edgetally.llm.language_id import fit_on_documents, held_out, predict_languages
from edgetally.llm.license_scan import scan_licenses
from edgetally.llm.near_duplicates import mark_near_duplicates
from edgetally.llm.packing import pack_documents
from edgetally.llm.personal_data import find_personal_data
from edgetally.llm.piece_tokenizer import encode_documents
from edgetally.llm.quality import score_quality
from edgetally.llm.resampling import resample
from edgetally.llm.secret_scan import scan_secrets
from edgetally.llm.toxicity import fit_severity, predict_severity
from edgetally.llm.warc import archive_round_trip
from edgetally.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return mark_near_duplicates(read_table(spark, folder, "documents")).drop("text_hash")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return score_quality(read_table(spark, folder, "documents"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to pieces and decoded again."""
    return encode_documents(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = read_table(spark, folder, "documents")
    return predict_severity(docs, fit_severity(docs, read_table(spark, folder, "labels")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training."""
    docs = read_table(spark, folder, "documents")
    wanted = docs.select("doc_id", held_out().alias("held_out"), F.col("text"))
    return predict_languages(wanted, fit_on_documents(docs))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return archive_round_trip(read_table(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group and survivor of every document's text."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove per language, in every order of application."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return audit_filter_orders(failed_filters(docs, labels))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
