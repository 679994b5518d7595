"""Template and source files, from a table or from repository checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.schemas import SOURCE_FILE_SCHEMA
from edgetally.sources.missing import read_or_empty


def source_files_from_table(table: DataFrame) -> DataFrame:
    """Rows as fetched: repeats kept, text unchanged."""
    return table.select("repository", "filepath", "content")


def read_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root/<repository>/``, whole text unchanged."""
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/")

    def read() -> DataFrame:
        files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
        # The file path is percent-encoded; a literal '+' must stay a '+'.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        rel = F.regexp_extract(path, r"\Q" + marker + r"\E/(.*)$", 1)
        return files.select(
            F.substring_index(rel, "/", 1).alias("repository"),
            rel.substr(F.instr(rel, "/") + 1, F.length(rel)).alias("filepath"),
            F.col("value").alias("content"),
        )

    return read_or_empty(spark, SOURCE_FILE_SCHEMA, read)
