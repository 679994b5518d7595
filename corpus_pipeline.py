"""Prepare a document corpus for training, one stored stage after another.

Documents whose language can't be told go, then exact and near duplicates;
secrets are masked, and what is left is packed into sequences. Each stage
works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgetally.llm.exact_duplicates import drop_exact_duplicates
from edgetally.llm.jobs import tokenizer_file
from edgetally.llm.language_id import drop_unidentified
from edgetally.llm.near_duplicates import drop_near_duplicates
from edgetally.llm.packing import pack_documents
from edgetally.llm.secret_scan import redact_secrets
from edgetally.llm.text import stored
from edgetally.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no known language."""
    return drop_unidentified(docs)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets and keep every document."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut all documents into sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
