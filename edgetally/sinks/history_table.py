"""The request history as an append-only Parquet table partitioned by UTC day.

An update appends only the requests the table does not hold yet, compared
null-safely on all four columns against just the days the batch touches, so
partition pruning keeps the comparison small however long the history grows.
A rerun, or a restart after a failed run, appends nothing twice. The table
assumes one writer at a time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.functions.dates import utc_day
from edgetally.runtime import checkpointed
from edgetally.schemas import REQUEST_COLUMNS, REQUEST_SCHEMA
from edgetally.sources.history import read_history_table
from edgetally.sources.missing import read_or_empty

DAY = "day"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType([*REQUEST_SCHEMA.fields, T.StructField(DAY, T.DateType())])
    return read_or_empty(spark, schema, lambda: spark.read.schema(schema).parquet(table))


def rows_to_append(spark: SparkSession, new_requests: DataFrame, table: str) -> DataFrame:
    """Distinct new requests the table does not hold, with their day; checkpointed.

    The days of the batch are gathered to name the partitions to compare
    with; their number is bounded by the calendar, not by the traffic.
    """
    batch = checkpointed(new_requests.select(*REQUEST_COLUMNS).distinct().withColumn(DAY, utc_day("ts")))
    days = [r[DAY] for r in batch.select(DAY).distinct().collect()]
    stored = _stored(spark, table).filter(F.col(DAY).isin(days)).select(*REQUEST_COLUMNS, DAY)
    fresh = batch.subtract(stored)
    return checkpointed(fresh)


def by_day(rows: DataFrame) -> DataFrame:
    """Group rows for a write partitioned by day, few files per day.

    The rebalance lets adaptive execution split a day that holds a large
    share of the traffic over several tasks and merge small days.
    """
    return rows.hint("rebalance", DAY)


def append_history(spark: SparkSession, new_requests: DataFrame, table: str) -> DataFrame:
    """Append the new requests to the table and return exactly the rows appended."""
    fresh = rows_to_append(spark, new_requests, table)
    by_day(fresh).write.mode("append").partitionBy(DAY).parquet(table)
    return fresh


def write_history_table(requests: DataFrame, table: str) -> None:
    """Write a whole history (already distinct) as a new table."""
    rows = requests.select(*REQUEST_COLUMNS).withColumn(DAY, utc_day("ts"))
    by_day(rows).write.mode("errorifexists").partitionBy(DAY).parquet(table)


def read_history(spark: SparkSession, table: str, only_day: date | None = None) -> DataFrame:
    """The four request columns of a history table; missing reads as empty.

    With ``only_day``, just that day's partition is read.
    """
    if only_day is None:
        return read_history_table(spark, table)
    return _stored(spark, table).filter(F.col(DAY) == F.lit(only_day)).select(*REQUEST_COLUMNS)
