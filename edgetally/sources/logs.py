"""The log store: every delivered log file, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.functions.text import drop_trailing_cr
from edgetally.schemas import LOG_LINE_SCHEMA
from edgetally.sources.missing import read_or_empty


def log_lines_from_table(table: DataFrame) -> DataFrame:
    """Lines of a table with ``log_file``, ``file_modified`` and ``line``.

    Rows stay as they are (repeats kept, nothing trimmed or decoded) except
    that one trailing carriage return left by CRLF files is removed.
    """
    return table.select("log_file", "file_modified", drop_trailing_cr(F.col("line")).alias("line"))


def _text_lines(reader) -> DataFrame:
    return reader.select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("value").alias("line"),
    )


# Names that Spark's file sources skip, but for the marker of a finished write.
_SKIPPED_NAMES = "{.*,_[!S]*,_S[!U]*}"


def ensure_every_file_is_read(spark: SparkSession, root: str) -> None:
    """Fail if files or folders under ``root`` have names that Spark leaves out (``_`` or ``.`` first)."""

    def exists(pattern: str) -> bool:
        schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("found", T.BooleanType())])
        # Only a pattern without any match gives the empty table with a second column.
        return len(read_or_empty(spark, schema, lambda: spark.read.text(pattern)).columns) == 1

    level = root.rstrip("/")
    while exists(f"{level}/*"):
        if exists(f"{level}/{_SKIPPED_NAMES}"):
            raise ValueError(f"the log store has names that start with '_' or '.' and can't be read: {level}")
        level += "/*"


def read_log_store(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root``, at any depth and with any extension.

    Lines split on LF, CRLF or CR. A missing store reads as zero lines. Spark
    skips names starting with ``_`` or ``.``; a store that has any fails.
    """
    ensure_every_file_is_read(spark, root)
    return read_or_empty(
        spark,
        LOG_LINE_SCHEMA,
        lambda: _text_lines(spark.read.option("recursiveFileLookup", True).text(root)),
    )


def stream_log_store(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log store as a stream of newly arrived files, oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _text_lines(reader.text(root))
