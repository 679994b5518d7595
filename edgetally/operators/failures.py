"""Failed requests and failure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions.dates import utc_day


def failure_counts(failed_requests: DataFrame) -> DataFrame:
    """Failed requests per full path and status code."""
    return failed_requests.groupBy("asset", F.col("status_code").alias("failure_code")).agg(
        F.count(F.lit(1)).alias("failure_count")
    )


def daily_failure_counts(failed_requests: DataFrame) -> DataFrame:
    """Failed requests per UTC day, full path and status code."""
    return failed_requests.groupBy(
        utc_day("ts").alias("day"), "asset", F.col("status_code").alias("failure_code")
    ).agg(F.count(F.lit(1)).alias("failure_count"))


def merge_failure_counts(new_counts: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add an earlier failure report to new counts, keys from either side kept.

    Repeated earlier keys are added together. This adds counts, so merging
    the same report twice counts it twice; never combine it with a history
    merge over the same period.
    """
    cols = ["asset", "failure_code", "failure_count"]
    return (
        new_counts.select(*cols)
        .unionByName(earlier.select(*cols))
        .groupBy("asset", "failure_code")
        .agg(F.sum("failure_count").cast("bigint").alias("failure_count"))
    )


def asset_failure_rates(requests: DataFrame) -> DataFrame:
    """Per full path: successes, failures and the share that failed."""
    return (
        requests.groupBy("asset")
        .agg(
            F.count_if(F.col("status_code") < 400).alias("successes"),
            F.count_if(F.col("status_code") >= 400).alias("failures"),
        )
        .withColumn("failure_share", F.col("failures") / (F.col("successes") + F.col("failures")))
    )


def broken_asset_paths(merged: DataFrame) -> DataFrame:
    """Paths (without query string) whose every request after the last success failed.

    Finds assets that a deployment or a clean-up removed while pages still
    load them. Failures are counted per path and time before they meet the
    last success, so retries of a hot path are combined on the map side.
    """
    requests = merged.withColumn("path", F.substring_index("asset", "?", 1))
    served = requests.filter(F.col("status_code") < 400).groupBy("path").agg(F.max("ts").alias("last_success"))
    failed_at = requests.filter(F.col("status_code") >= 400).groupBy("path", "ts").agg(F.count(F.lit(1)).alias("n"))
    return (
        failed_at.join(served, "path")
        .filter(F.col("ts") > F.col("last_success"))
        .groupBy("path", "last_success")
        .agg(F.min("ts").alias("first_failure"), F.sum("n").cast("bigint").alias("failures_since"))
    )
