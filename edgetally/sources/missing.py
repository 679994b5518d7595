"""Read a location that may not exist yet as an empty, typed table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def is_missing_path(err: AnalysisException) -> bool:
    """True when Spark refused a read because the location does not exist or holds no files."""
    condition = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_empty(spark: SparkSession, schema: StructType, read: Callable[[], DataFrame]) -> DataFrame:
    """Run ``read``; a missing location gives zero rows of ``schema``.

    Anything else (a corrupt or unreadable file) still fails the job.
    """
    try:
        return read()
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise
