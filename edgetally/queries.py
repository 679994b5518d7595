"""Named reports over a folder of input tables.

Every function takes a SparkSession and the folder holding the job's Parquet
tables (``access_log_lines``, ``asset_inventory``, ``request_history``,
``failure_report_prior``, ``usage_report_prior``, ``source_files``) and
returns a lazy DataFrame. Jobs that write files put them in a fresh folder
under the session's checkpoint location.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.config import DEFAULT_BOT_TERMS, DEFAULT_SEARCH_TERMS, UsageSettings
from edgetally.operators import failures as fl
from edgetally.operators import reports as rp
from edgetally.operators import requests as rq
from edgetally.operators import scripts as sc
from edgetally.operators import usage as us
from edgetally.operators import versions as vs
from edgetally.plans.incremental import (
    accumulate_failure_reports,
    accumulate_usage_totals,
    monthly_usage_runs,
    seed_history,
    store_history_by_month,
)
from edgetally.plans.inputs import JobInputs
from edgetally.plans.script_audit import audit_script_references
from edgetally.plans.usage_run import UsageRunOutputs, run_usage_job
from edgetally.runtime import checkpointed, new_run_dir
from edgetally.schemas import REQUEST_COLUMNS
from edgetally.sinks.documents import request_documents, write_json_arrays, write_json_lines, write_text_document
from edgetally.sinks.history_table import append_history
from edgetally.sinks.stored_history import COUNT_SCHEMA, DAY, StoredHistory
from edgetally.sinks.quarantine import read_rejected, set_aside_history, write_split_lines
from edgetally.sources.history import read_history_json, read_history_table
from edgetally.sources.inventory import inventory_keys

# Parameters of the reports, as a data team would schedule them.
STALE_AS_OF = datetime(2025, 9, 1, tzinfo=timezone.utc)
STALE_IDLE_DAYS = 30
SINGLE_DAY = date(2025, 7, 15)
TOP_K = 20
LATE_FILE_SECONDS = 86400
LOG_GAP_SECONDS = 3600
SCOPED_INVENTORY_SCOPE = "js/"
KEEP_REQUESTS_FROM = date(2025, 7, 1)


# Logs to requests -----------------------------------------------------------

def log_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line with its file and arrival time; one trailing CR removed."""
    return JobInputs(spark, folder).lines()


def parsed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests (method, path, UTC time, status) of the lines that pass every check."""
    return JobInputs(spark, folder).parsed()


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write parsed requests and rejected lines side by side; return the rejected."""
    path = f"{new_run_dir(spark, 'log-lines')}/lines"
    write_split_lines(JobInputs(spark, folder).annotated(), path)
    return read_rejected(spark, path)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per reason, to see how much of the log was dropped and why."""
    return rq.reject_reason_counts(rq.rejected_lines(JobInputs(spark, folder).annotated()))


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged request once: equal method, path, second and status collapse."""
    return JobInputs(spark, folder).new_requests()


def successful_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests that count as use: status below 400."""
    return rq.successful(JobInputs(spark, folder).new_requests())


def failed_log_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests from the logs with status 400 or above, full path kept."""
    return rq.failed(JobInputs(spark, folder).new_requests())


def served_asset_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Successful requests with the store path they served (scope prefix removed once)."""
    inputs = JobInputs(spark, folder)
    return rq.with_served_path(rq.successful(inputs.new_requests()), inputs.log_scope)


def duplicate_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per path: log records, distinct requests and the duplicates between them."""
    return rq.duplicate_request_counts(JobInputs(spark, folder).parsed())


def log_file_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, parsed and rejected lines, and the parsed time range."""
    return rq.log_file_statistics(JobInputs(spark, folder).annotated())


def late_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log files delivered more than a day after the latest request they record."""
    return rq.late_log_files(JobInputs(spark, folder).annotated(), LATE_FILE_SECONDS)


def log_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of over an hour for which no access log exists."""
    inputs = JobInputs(spark, folder)
    return rq.log_delivery_gaps(inputs.lines(), inputs.history(), LOG_GAP_SECONDS)


def daily_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per UTC day of file arrival and reason."""
    return rq.daily_reject_counts(JobInputs(spark, folder).annotated())


def known_asset_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct successful requests per known asset and referring host."""
    inputs = JobInputs(spark, folder)
    return us.known_asset_referrers(inputs.annotated(), inputs.keys(), inputs.log_scope)


# History ----------------------------------------------------------------------

def history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Usable saved requests; rows without time or status are written aside."""
    path = f"{new_run_dir(spark, 'history-load')}/quarantine"
    return set_aside_history(JobInputs(spark, folder).raw_history(), path)


def history_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Saved history rows without a time or status, with the problem."""
    return JobInputs(spark, folder).quarantine()


def merged_history(spark: SparkSession, folder: str) -> DataFrame:
    """New requests and the saved history, each request once; reruns change nothing."""
    return JobInputs(spark, folder).merged()


def hourly_request_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Merged requests per UTC hour of day, split into successes and failures."""
    return rq.hourly_request_profile(JobInputs(spark, folder).merged())


def scope_mismatch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Paths that contain the scope without starting with it, never matched."""
    inputs = JobInputs(spark, folder)
    return rq.scope_mismatch_requests(inputs.merged(), inputs.log_scope)


# Failures -----------------------------------------------------------------------

def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests of the merged history, full paths, for investigation."""
    return rq.failed(JobInputs(spark, folder).merged())


def failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests per full path and status code."""
    return fl.failure_counts(rq.failed(JobInputs(spark, folder).merged()))


def daily_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests per UTC day, full path and status code."""
    return fl.daily_failure_counts(rq.failed(JobInputs(spark, folder).merged()))


def merged_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """This run's failure counts plus the earlier failure report."""
    inputs = JobInputs(spark, folder)
    return fl.merge_failure_counts(fl.failure_counts(rq.failed(inputs.merged())), inputs.failure_report())


def asset_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per full path: successes, failures and the share that failed."""
    return fl.asset_failure_rates(JobInputs(spark, folder).merged())


def broken_asset_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths that were served once and have only failed since."""
    return fl.broken_asset_paths(JobInputs(spark, folder).merged())


# Inventory and usage ------------------------------------------------------------

def asset_inventory_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the asset store listing, exactly as listed."""
    return inventory_keys(JobInputs(spark, folder).inventory())


def scoped_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory keys containing the asset scope (here 'js/')."""
    inputs = JobInputs(spark, folder, asset_scope=SCOPED_INVENTORY_SCOPE)
    return inputs.keys()


def known_asset_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Merged successes whose served path is an inventory key."""
    inputs = JobInputs(spark, folder)
    return us.known_asset_requests(inputs.merged(), inputs.keys(), inputs.log_scope)


def unknown_asset_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Successes per served path that matches no inventory key."""
    inputs = JobInputs(spark, folder)
    return us.unknown_asset_paths(inputs.merged(), inputs.keys(), inputs.log_scope)


def _totals(inputs: JobInputs) -> DataFrame:
    return us.usage_totals(inputs.merged(), inputs.keys(), inputs.log_scope)


def _daily(inputs: JobInputs) -> DataFrame:
    return us.daily_usage(inputs.merged(), inputs.keys(), inputs.log_scope)


def _known(inputs: JobInputs) -> DataFrame:
    return us.known_asset_requests(inputs.merged(), inputs.keys(), inputs.log_scope)


def usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every inventory key with its successful requests over all time, zeros included."""
    return _totals(JobInputs(spark, folder))


def ranked_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Usage totals with their place, most used first, ties by asset."""
    return us.ranked_usage_totals(_totals(JobInputs(spark, folder)))


def top_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most used inventory assets."""
    return us.top_assets(_totals(JobInputs(spark, folder)), TOP_K)


def unused_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory keys no successful request ever served: removal candidates."""
    return us.unused_assets(_totals(JobInputs(spark, folder)))


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Known successes per UTC day and asset."""
    return _daily(JobInputs(spark, folder))


def daily_usage_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Every inventory key on every UTC day with a success, zero by default."""
    inputs = JobInputs(spark, folder)
    return us.daily_usage_dense(inputs.merged(), inputs.keys(), inputs.log_scope)


def monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Known successes per UTC month and asset."""
    return us.monthly_usage(_daily(JobInputs(spark, folder)))


def usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily usage with per-day, per-asset and overall subtotals."""
    return us.usage_rollup(_daily(JobInputs(spark, folder)))


def daily_distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: distinct known assets served and the day's total."""
    return us.daily_distinct_assets(_daily(JobInputs(spark, folder)))


def asset_first_last_served(spark: SparkSession, folder: str) -> DataFrame:
    """Per served key: first and last success, days served and successes."""
    inputs = JobInputs(spark, folder)
    return us.asset_first_last_served(inputs.merged(), inputs.keys(), inputs.log_scope)


def stale_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with no known success in the thirty days before 1 September 2025."""
    inputs = JobInputs(spark, folder)
    return us.stale_assets(inputs.merged(), inputs.keys(), STALE_AS_OF, STALE_IDLE_DAYS, inputs.log_scope)


def not_modified_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per served key: share of successes answered 304 Not Modified."""
    inputs = JobInputs(spark, folder)
    return us.not_modified_share(inputs.merged(), inputs.keys(), inputs.log_scope)


def asset_transfer_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: full-content successes times the stored object size."""
    inputs = JobInputs(spark, folder)
    return us.asset_transfer_estimate(inputs.merged(), inputs.inventory(), inputs.log_scope)


def unused_since_deploy(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with no known success at or after their last write."""
    inputs = JobInputs(spark, folder)
    return us.unused_since_deploy(inputs.merged(), inputs.inventory(), inputs.log_scope)


def usage_by_asset_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per file type: stored keys, their requests and how many were never served."""
    return us.usage_by_asset_type(_totals(JobInputs(spark, folder)))


def bot_only_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored assets that only crawlers, probes and scripts still request."""
    inputs = JobInputs(spark, folder)
    return us.bot_only_assets(inputs.annotated(), inputs.keys(), DEFAULT_BOT_TERMS, inputs.log_scope)


def outdated_asset_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for old or deleted versions of an asset after a newer one was stored."""
    inputs = JobInputs(spark, folder)
    return vs.outdated_asset_requests(inputs.merged(), inputs.inventory(), inputs.log_scope).select(
        "path", "replacement", "superseded_at", "requests", "failures", "last_requested"
    )


def asset_size_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored assets over four times the median size of their file type, with their usage."""
    inputs = JobInputs(spark, folder)
    return us.asset_size_outliers(inputs.inventory(), _totals(inputs))


def single_day_usage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Usage totals of one UTC day (15 July 2025)."""
    inputs = JobInputs(spark, folder)
    return us.single_day_usage(inputs.merged(), inputs.keys(), SINGLE_DAY, inputs.log_scope)


def query_string_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: successes that missed it only because of a query string."""
    inputs = JobInputs(spark, folder)
    return us.query_string_requests(inputs.merged(), inputs.keys(), inputs.log_scope)


def inventory_scope_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored under the scope prefix, with the successes they miss."""
    inputs = JobInputs(spark, folder)
    return us.inventory_scope_mismatch(inputs.merged(), inputs.keys(), inputs.log_scope)


# Usage reports ------------------------------------------------------------------

def usage_report_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier nested usage reports as one row per report and asset."""
    return rp.usage_report_flatten(JobInputs(spark, folder).usage_reports())


def usage_report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the earlier daily reports that the saved requests don't bear out."""
    inputs = JobInputs(spark, folder)
    return rp.usage_report_differences(inputs.usage_reports(), inputs.merged(), inputs.log_scope)


def merged_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """This run's totals plus the earlier cumulative report, ranked."""
    inputs = JobInputs(spark, folder)
    return rp.merged_usage_totals(_totals(inputs), inputs.usage_reports())


def usage_report_maps(spark: SparkSession, folder: str) -> DataFrame:
    """One report per day with a success plus the cumulative total, as maps."""
    inputs = JobInputs(spark, folder)
    dense = us.daily_usage_dense(inputs.merged(), inputs.keys(), inputs.log_scope)
    return rp.usage_report_maps(dense)



def usage_totals_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the total usage document and return it as read back."""
    inputs = JobInputs(spark, folder)
    merged = inputs.merged()
    report = rp.total_report(_totals(inputs), rq.successful(merged).exists())
    path = f"{new_run_dir(spark, 'usage-totals-export')}/successful-asset-requests"
    rp.totals_document(report).select(F.col("doc").alias("value")).write.text(path)
    return spark.read.text(path).select(F.col("value").alias("doc"))


# Writing jobs ---------------------------------------------------------------------

def asset_usage_run(spark: SparkSession, folder: str) -> DataFrame:
    """The full run; its outputs go to a fresh folder under the checkpoint location."""
    inputs = JobInputs(spark, folder)
    outputs = UsageRunOutputs(new_run_dir(spark, "usage-run"))
    settings = UsageSettings(inputs.log_scope, inputs.asset_scope)
    return run_usage_job(spark, inputs.lines(), inputs.inventory(), inputs.history(), outputs, settings)


def history_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the merged history as JSON arrays; return the objects as read back."""
    path = f"{new_run_dir(spark, 'history-export')}/raw-asset-access-data"
    write_json_arrays(request_documents(JobInputs(spark, folder).merged()), path)
    return request_documents(read_history_json(spark, path))


def failed_request_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write failed requests as JSON Lines (none: no file) and return the lines."""
    path = f"{new_run_dir(spark, 'failed-export')}/failed-asset-requests"
    docs = request_documents(rq.failed(JobInputs(spark, folder).merged()))
    if not write_json_lines(docs, path):
        return spark.createDataFrame([], "doc string")
    return spark.read.text(path).select(F.col("value").alias("doc"))


def history_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a history table with the saved history, then append this run's requests."""
    inputs = JobInputs(spark, folder)
    table = f"{new_run_dir(spark, 'history-append')}/history"
    seed_history(spark, inputs.history(), table)
    return append_history(spark, inputs.new_requests(), table)


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history month by month, compact it and return all its requests."""
    inputs = JobInputs(spark, folder)
    stored = StoredHistory(spark, f"{new_run_dir(spark, 'history-compaction')}/history")
    store_history_by_month(stored, inputs.lines(), inputs.history(), inputs.log_scope)
    stored.compact()
    return stored.requests().select(*REQUEST_COLUMNS, DAY)


def history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the requests before July 2025 by daily counts; return the counts."""
    stored = StoredHistory(spark, f"{new_run_dir(spark, 'history-retention')}/history")
    stored.append(JobInputs(spark, folder).merged())
    stored.archive_before(KEEP_REQUESTS_FROM)
    return stored.archived_counts().select(*COUNT_SCHEMA.names)


def monthly_incremental_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The usage job run once per arrival month over a growing history."""
    inputs = JobInputs(spark, folder)
    settings = UsageSettings(inputs.log_scope, inputs.asset_scope)
    root = new_run_dir(spark, "monthly-runs")
    return monthly_usage_runs(spark, inputs.lines(), inputs.inventory(), inputs.history(), root, settings)


def usage_total_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative usage totals carried from month to month in totals documents."""
    inputs = JobInputs(spark, folder)
    root = new_run_dir(spark, "usage-totals")
    return accumulate_usage_totals(spark, inputs.lines(), inputs.keys(), inputs.usage_reports(), root, inputs.log_scope)


def failure_report_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    """A failure report carried across monthly runs, each adding its month."""
    inputs = JobInputs(spark, folder)
    root = new_run_dir(spark, "failure-reports")
    return accumulate_failure_reports(spark, inputs.lines(), inputs.failure_report(), root, inputs.log_scope)


def missing_source_as_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Read a history location that does not exist: zero rows, typed."""
    inputs = JobInputs(spark, folder)
    absent = f"{new_run_dir(spark, 'missing-source')}/raw-asset-access-data"
    columns = inputs.raw_history().columns
    return read_history_table(spark, absent).unionByName(read_history_json(spark, absent)).select(*columns)


# Script audit ----------------------------------------------------------------------

def source_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Template and source files as fetched, repeats kept."""
    return JobInputs(spark, folder).source_files()


def distinct_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository and file path once."""
    return sc.distinct_source_files(JobInputs(spark, folder).source_files())


def search_hits_per_term(spark: SparkSession, folder: str) -> DataFrame:
    """Per search term, the files that mention it, ignoring case."""
    files = JobInputs(spark, folder).source_files()
    return sc.search_hits_per_term(files, DEFAULT_SEARCH_TERMS).distinct()


def matching_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that mention any search term, each once."""
    files = JobInputs(spark, folder).source_files()
    return sc.matching_source_files(files, DEFAULT_SEARCH_TERMS).select("repository", "filepath").distinct()


def _references(inputs: JobInputs) -> DataFrame:
    return audit_script_references(inputs.source_files(), DEFAULT_SEARCH_TERMS)


def script_references(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the selected files that load a script, with line number and name."""
    return _references(JobInputs(spark, folder))


def script_reference_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """The Markdown table rows; the table is also written (when not empty)."""
    # The references are found once; the table's order, header and text all come from them.
    rows = sc.script_reference_markdown(checkpointed(_references(JobInputs(spark, folder))))
    write_text_document(rows, [F.col("row_number")], f"{new_run_dir(spark, 'script-markdown')}/identified_assets.md")
    return rows


def script_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The whole audit: search, extract references and write the Markdown table."""
    path = f"{new_run_dir(spark, 'script-audit')}/identified_assets.md"
    return audit_script_references(JobInputs(spark, folder).source_files(), DEFAULT_SEARCH_TERMS, path)


def script_reference_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Template lines that load an old or missing version of a script, with the newest stored one."""
    inputs = JobInputs(spark, folder)
    return vs.script_reference_updates(_references(inputs), inputs.inventory())


def script_assets_inventory_match(spark: SparkSession, folder: str) -> DataFrame:
    """Per referenced script name: references and inventory keys with that name."""
    inputs = JobInputs(spark, folder)
    return sc.script_assets_inventory_match(_references(inputs), inventory_keys(inputs.inventory()))


def referenced_script_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per referenced script name: successful requests of the matching keys."""
    inputs = JobInputs(spark, folder)
    return sc.referenced_script_usage(_references(inputs), _totals(inputs))


def asset_removal_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored asset: its requests, the templates' references to it and whether it can go."""
    inputs = JobInputs(spark, folder)
    return us.asset_removal_plan(inputs.merged(), inputs.inventory(), _references(inputs), inputs.log_scope)


def unreferenced_served_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Served .js keys whose file name no selected template loads."""
    inputs = JobInputs(spark, folder)
    return sc.unreferenced_served_scripts(_totals(inputs), _references(inputs))


# Estimates -------------------------------------------------------------------------


# Run summary ------------------------------------------------------------------------

def run_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One row of counts describing a run.

    Two scalar subqueries carry almost everything: one over the annotated
    lines (files, lines, rejected), and one over the distinct requests of the
    logs and the history, each tagged with where it came from, so the
    new, earlier, merged, successful, failed and known counts come from a
    single deduplication.
    """
    inputs = JobInputs(spark, folder)
    annotated = inputs.annotated()
    one = F.count(F.lit(1))

    def scalar(df: DataFrame, **aggs):
        return df.agg(F.struct(*[agg.alias(name) for name, agg in aggs.items()]).alias("s")).scalar()

    lines = scalar(
        annotated,
        log_files=F.count_distinct("log_file"),
        log_lines=one,
        rejected_lines=F.count_if(F.col("reason").isNotNull()),
    )
    tagged = (
        rq.parsed_requests(annotated).select(*REQUEST_COLUMNS, F.lit(1).alias("_new"), F.lit(0).alias("_old"))
        .unionByName(inputs.history().select(*REQUEST_COLUMNS, F.lit(0).alias("_new"), F.lit(1).alias("_old")))
    )
    per_request = tagged.groupBy(*REQUEST_COLUMNS).agg(F.max("_new").alias("is_new"), F.sum("_old").alias("old_rows"))
    known_keys = inputs.keys().select(F.col("asset").alias("served_path"), F.lit(True).alias("_known"))
    matched = rq.with_served_path(per_request, inputs.log_scope).join(known_keys, "served_path", "left")
    success = F.col("status_code") < 400
    requests = scalar(
        matched,
        new_requests=F.count_if(F.col("is_new") == 1),
        history_rows=F.coalesce(F.sum("old_rows"), F.lit(0)).cast("bigint"),
        merged_requests=one,
        successful=F.count_if(success),
        failed=F.count_if(F.col("status_code") >= 400),
        known=F.count_if(success & F.col("_known").isNotNull()),
    )
    stats = spark.range(1).select(
        lines["log_files"].alias("log_files"),
        lines["log_lines"].alias("log_lines"),
        lines["rejected_lines"].alias("rejected_lines"),
        inputs.inventory().agg(one).scalar().alias("inventory_assets"),
        requests["new_requests"].alias("new_requests"),
        requests["history_rows"].alias("history_rows"),
        requests["merged_requests"].alias("merged_requests"),
        requests["successful"].alias("successful"),
        requests["failed"].alias("failed"),
        requests["known"].alias("known"),
    )
    return stats.withColumn("unknown", F.col("successful") - F.col("known"))
