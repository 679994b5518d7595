"""Runs that advance stored state one batch of log files at a time.

Batches are the log files grouped by the UTC month of their arrival
(``file_modified``), processed oldest first, as a monthly schedule would run
them. Each run reads only what the previous run wrote, so a run can be
repeated or resumed on its own.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.config import UsageSettings
from edgetally.functions.dates import utc_month_start
from edgetally.operators import failures as fl
from edgetally.operators import requests as rq
from edgetally.operators import usage as us
from edgetally.operators.reports import (
    TOTAL_REPORT_ID,
    added_totals,
    earlier_total,
    read_totals_document,
    totals_document_lines,
)
from edgetally.schemas import FAILURE_REPORT_SCHEMA
from edgetally.sinks.documents import write_text_document
from edgetally.sinks.history_table import append_history, read_history
from edgetally.sinks.stored_history import StoredHistory
from edgetally.sources.inventory import inventory_keys

BATCH = "batch_month"


def with_arrival_month(lines: DataFrame) -> DataFrame:
    """Tag each line with the UTC month its file arrived in."""
    return lines.withColumn(BATCH, utc_month_start("file_modified"))


def arrival_months(lines: DataFrame) -> list:
    """The batch months, oldest first; one per calendar month of arrivals."""
    tagged = with_arrival_month(lines.filter("file_modified is not null"))
    return [r[BATCH] for r in tagged.select(BATCH).distinct().orderBy(BATCH).collect()]


def arrived_in(lines: DataFrame, month: date) -> DataFrame:
    """Lines of the files that arrived in a UTC month, as a range that Spark pushes into the scan."""
    first = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
    after = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
    return lines.filter((F.col("file_modified") >= F.lit(first)) & (F.col("file_modified") < F.lit(after)))


def batch_requests(lines: DataFrame, month, log_scope: str) -> DataFrame:
    """Distinct requests parsed from the files that arrived in ``month``."""
    batch = arrived_in(lines, month)
    return rq.distinct_requests(rq.parsed_requests(rq.annotate_lines(batch, log_scope)))


def seed_history(spark: SparkSession, history: DataFrame, table: str) -> DataFrame:
    """Start a history table from saved requests (each request once)."""
    return append_history(spark, history, table)


def store_history_by_month(stored: StoredHistory, lines: DataFrame, history: DataFrame, log_scope: str) -> None:
    """Store saved requests, then append those of each arrival month, one run a month."""
    stored.append(history)
    for month in arrival_months(lines):
        stored.append(batch_requests(lines, month, log_scope))


def monthly_usage_runs(
    spark: SparkSession,
    lines: DataFrame,
    inventory: DataFrame,
    history: DataFrame,
    root: str,
    settings: UsageSettings = UsageSettings(),
) -> DataFrame:
    """Run the usage job once per arrival month; return the last totals.

    Every run appends its new requests to the history table and writes the
    totals report under ``root/totals/run=<n>``.
    """
    table = f"{root}/history"
    keys = us.scoped_inventory(inventory_keys(inventory), settings.asset_scope)
    seed_history(spark, history, table)
    for n, month in enumerate(arrival_months(lines), start=1):
        append_history(spark, batch_requests(lines, month, settings.log_scope), table)
        saved = read_history(spark, table)
        totals = us.usage_totals(saved, keys, settings.log_scope)
        listed = us.ranked_usage_totals(totals.filter(rq.successful(saved).exists()))
        write_text_document(totals_document_lines(listed), [F.col("position")], f"{root}/totals/run={n}")
    return us.usage_totals(read_history(spark, table), keys, settings.log_scope)


def accumulate_failure_reports(
    spark: SparkSession,
    lines: DataFrame,
    starting_report: DataFrame,
    root: str,
    log_scope: str,
) -> DataFrame:
    """Add each arrival month's failures to the running report; return the last.

    Run ``n`` reads the report written by run ``n - 1``, adds the
    distinct failed requests of its own batch, and writes the new report.
    Counts add up, so a request repeated in two batches counts in both.
    """
    current = starting_report.select("asset", "failure_code", "failure_count")
    path = f"{root}/report/run=0"
    current.write.mode("errorifexists").parquet(path)
    for n, month in enumerate(arrival_months(lines), start=1):
        earlier = spark.read.schema(FAILURE_REPORT_SCHEMA).parquet(path)
        counts = fl.failure_counts(rq.failed(batch_requests(lines, month, log_scope)))
        path = f"{root}/report/run={n}"
        fl.merge_failure_counts(counts, earlier).write.mode("errorifexists").parquet(path)
    return spark.read.schema(FAILURE_REPORT_SCHEMA).parquet(path)


def accumulate_usage_totals(
    spark: SparkSession,
    lines: DataFrame,
    keys: DataFrame,
    reports: DataFrame,
    root: str,
    log_scope: str,
) -> DataFrame:
    """Carry usage totals from one monthly run to the next without keeping requests.

    Each run reads the totals document that the last one wrote, adds the
    successes of its own batch and writes the next document. The first
    document is the earlier ``total`` report, if there is one.
    """
    path = f"{root}/totals/run=0"

    def write(totals: DataFrame) -> None:
        write_text_document(totals_document_lines(us.ranked_usage_totals(totals)), [F.col("position")], path)

    first = reports.filter(F.col("report_id") == TOTAL_REPORT_ID)
    if not first.isEmpty():
        write(added_totals(earlier_total(first).filter("asset is not null")))
    for n, month in enumerate(arrival_months(lines), start=1):
        earlier = read_totals_document(spark, path)
        path = f"{root}/totals/run={n}"
        write(added_totals(earlier, us.usage_totals(batch_requests(lines, month, log_scope), keys, log_scope)))
    unused = keys.select("asset", F.lit(0).cast("bigint").alias("request_count"))
    return us.ranked_usage_totals(added_totals(read_totals_document(spark, path), unused))
