"""The request history saved by the previous run.

The history is the job's only state. It is kept as a Parquet table
partitioned by UTC day, and it can also be read from (and written to) the
saved-history document: a JSON array of objects with ``requestType``,
``asset``, ``timestamp`` (ISO instant with milliseconds) and ``statusCode``.

Rows without a time or a status cannot be placed in a day or classed as a
success or a failure, so they are set aside instead of being used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.schemas import HISTORY_JSON_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA
from edgetally.sources.missing import read_or_empty

# ISO instant with milliseconds; the trailing zone letter is parsed as UTC.
HISTORY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def usable_history(history: DataFrame) -> DataFrame:
    """Rows with both a time and a status; repeats and null methods kept."""
    return history.select(*REQUEST_COLUMNS).filter(F.col("ts").isNotNull() & F.col("status_code").isNotNull())


def quarantined_history(history: DataFrame) -> DataFrame:
    """Rows the run cannot use, with the problem: ``null_ts`` or ``null_status``."""
    problem = F.when(F.col("ts").isNull(), F.lit("null_ts")).otherwise(F.lit("null_status"))
    return (
        history.select(*REQUEST_COLUMNS)
        .filter(F.col("ts").isNull() | F.col("status_code").isNull())
        .withColumn("problem", problem)
    )


def read_history_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet history table; a missing table, or one without rows yet, reads as zero rows."""
    return read_or_empty(
        spark, REQUEST_SCHEMA, lambda: spark.read.schema(REQUEST_SCHEMA).parquet(path).select(*REQUEST_COLUMNS)
    )


def _whole_number(name: str) -> Column:
    """A JSON number or text as an int; anything but a whole number fails."""
    # As text, 200.0 would lose its fraction and pass.
    fraction = F.schema_of_variant(name).startswith("DECIMAL")
    text = F.col(name).cast("string")
    failed = F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), text))
    return F.when(fraction, failed.cast("int")).otherwise(text.cast("int"))


def read_history_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved-history documents (JSON arrays). Missing reads as empty; corrupt fails.

    The status, a number or text, must be written as a whole number, and the time
    must be an ISO instant, otherwise the run fails rather than guessing.
    """

    def read() -> DataFrame:
        docs = (
            spark.read.schema(HISTORY_JSON_SCHEMA)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .json(path)
        )
        return docs.select(
            F.col("requestType").alias("request_type"),
            F.col("asset"),
            F.to_timestamp(F.col("timestamp"), HISTORY_TIME_FORMAT).alias("ts"),
            _whole_number("statusCode").alias("status_code"),
        )

    return read_or_empty(spark, REQUEST_SCHEMA, read)
