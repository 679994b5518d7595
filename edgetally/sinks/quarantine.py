"""Write usable rows and set-aside rows side by side, from one pass.

Parsed requests and rejected log lines come from the same parse, so they are
written together as one table partitioned by ``outcome``: ``parsed`` rows hold
the request columns, ``rejected`` rows the file, the line and the reason. One
scan, one parse and one write produce both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.schemas import REQUEST_COLUMNS, REQUEST_SCHEMA
from edgetally.sources.history import quarantined_history, usable_history

OUTCOME = "outcome"
PARSED = "parsed"
REJECTED = "rejected"


def write_split_lines(annotated: DataFrame, path: str) -> None:
    """Write annotated log lines as ``outcome=parsed`` and ``outcome=rejected``."""
    kept = F.col("reason").isNull()
    rows = annotated.select(
        F.when(~kept, F.col("log_file")).alias("log_file"),
        F.when(~kept, F.col("line")).alias("line"),
        "reason",
        *[F.when(kept, F.col(c)).alias(c) for c in REQUEST_COLUMNS],
        F.when(kept, F.lit(PARSED)).otherwise(F.lit(REJECTED)).alias(OUTCOME),
    )
    rows.write.mode("errorifexists").partitionBy(OUTCOME).parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The written lines; a log without lines leaves a table without files."""
    requests = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REQUEST_SCHEMA.fields)
    return spark.read.schema(f"log_file string, line string, reason string, {requests}, {OUTCOME} string").parquet(path)


def read_parsed(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).filter(F.col(OUTCOME) == PARSED).select(*REQUEST_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).filter(F.col(OUTCOME) == REJECTED).select("log_file", "line", "reason")


def set_aside_history(history: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rows the run cannot use to ``quarantine_path``; return the usable rows."""
    quarantined_history(history).write.mode("errorifexists").parquet(quarantine_path)
    return usable_history(history)
