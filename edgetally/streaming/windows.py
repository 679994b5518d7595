"""Daily usage windows over the log stream, with a lateness bound.

Unlike the history ingest, which accepts requests however late they arrive,
this job keeps its state bounded: requests are deduplicated within the
watermark and counted in one-day event-time windows, and a window's count is
emitted once the watermark passes its end. Requests arriving after their
window closed are dropped. Use it for live dashboards; use the ingest for
exact reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from edgetally.config import DEFAULT_LOG_SCOPE
from edgetally.functions.dates import utc_day
from edgetally.operators import requests as rq
from edgetally.schemas import REQUEST_COLUMNS
from edgetally.sources.missing import read_or_empty

DEFAULT_LATENESS = "2 days"
_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("asset", T.StringType()),
        T.StructField("request_count", T.LongType()),
    ]
)


def windowed_daily_usage(
    lines: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Known successes per one-day window (UTC) and asset, from a stream of lines."""
    parsed = rq.parsed_requests(rq.annotate_lines(lines, log_scope))
    deduped = parsed.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(REQUEST_COLUMNS)
    known = rq.with_served_path(rq.successful(deduped), log_scope).join(
        keys.select(F.col("asset").alias("served_path")), "served_path", "left_semi"
    )
    counts = known.groupBy(F.window("ts", "1 day").alias("window"), F.col("served_path").alias("asset")).agg(
        F.count(F.lit(1)).alias("request_count")
    )
    return counts.select(utc_day(F.col("window.start")).alias("day"), "asset", "request_count")


def start_windowed_daily_usage(
    lines: DataFrame,
    keys: DataFrame,
    output: str,
    checkpoint: str,
    log_scope: str = DEFAULT_LOG_SCOPE,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append closed windows to a Parquet folder; progress saved under ``checkpoint``."""
    writer = (
        windowed_daily_usage(lines, keys, log_scope, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_windowed_daily_usage(spark: SparkSession, output: str) -> DataFrame:
    """The windows closed so far; none before the stream has written its first."""
    return read_or_empty(spark, _WINDOW_SCHEMA, lambda: spark.read.schema(_WINDOW_SCHEMA).parquet(output))
