"""From log lines to requests, and the merged request history.

Plans here stay narrow until a deduplication: the parse is one projection
over the scanned lines, and the only shuffles are the distinct and the
per-key counts, each of which aggregates partially on the map side first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.config import DEFAULT_LOG_SCOPE
from edgetally.functions.dates import utc_day, utc_hour
from edgetally.functions.parsing import logged_time, parse_stages
from edgetally.functions.text import strip_prefix_once
from edgetally.schemas import REQUEST_COLUMNS

PARSED_COLUMNS = [*REQUEST_COLUMNS, "reason"]


def annotate_lines(lines: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Add the parsed fields and the reject reason (null when kept) to each line.

    The parse runs as a few projections that each name the values the next
    one reuses. The final values come out of a one-row generator: without
    it, Catalyst would push later filters on ``reason`` below the projection
    and copy the whole parse into the filter, evaluating it twice per line.
    """
    keep = lines.columns
    *steps, last = parse_stages(F.col("line"), log_scope)
    staged = lines
    carried: list[str] = []
    for step in steps:
        staged = staged.select(*keep, *carried, *[expr.alias(name) for name, expr in step.items()])
        carried = [*carried, *step]
    parsed = F.struct(*[last[name].alias(name) for name in PARSED_COLUMNS])
    return staged.select(*keep, F.inline(F.array(parsed)))


# Host of a referring URL: the text after ``scheme://`` up to a port, path,
# query or fragment.
REFERRER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"


def with_referrer_host(annotated: DataFrame) -> DataFrame:
    """Add the host of the referrer (the second quoted field), '-' when absent."""
    referrer = F.split_part(F.col("line"), F.lit('"'), F.lit(4))
    host = F.lower(F.regexp_extract(referrer, REFERRER_HOST_PATTERN, 1))
    return annotated.withColumn("referrer_host", F.when(host == "", F.lit("-")).otherwise(host))


def from_bot(line: Column, terms: Sequence[str]) -> Column:
    """Whether the user agent (the third quoted field behind the time) names a bot, ignoring case."""
    fields = F.split(line, '"', -1)
    agent = F.lower(F.when(F.size(fields) > 6, F.get(fields, 5)).otherwise(F.lit("")))
    return reduce(Column.__or__, (agent.contains(term.lower()) for term in terms))


def parsed_requests(annotated: DataFrame) -> DataFrame:
    """Requests of the lines that pass every check; repeated lines repeat."""
    return annotated.filter(F.col("reason").isNull()).select(*REQUEST_COLUMNS)


def rejected_lines(annotated: DataFrame) -> DataFrame:
    """Every line that gives no request, with the first check it fails."""
    return annotated.filter(F.col("reason").isNotNull()).select("log_file", "line", "reason")


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected lines per reason; reasons with no line are absent."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("line_count"))


def daily_reject_counts(annotated: DataFrame) -> DataFrame:
    """Rejected lines per UTC day of file arrival and reason.

    A jump in one reason from one day on points at a change in the log
    format or in what the store is asked for.
    """
    return (
        annotated.filter(F.col("reason").isNotNull())
        .groupBy(utc_day("file_modified").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct (method, path, time, status); nulls compare equal.

    The shuffle hashes all four columns, so a path that carries a large share
    of the traffic still spreads over many partitions.
    """
    return requests.select(*REQUEST_COLUMNS).distinct()


def merge_history(new_requests: DataFrame, history: DataFrame) -> DataFrame:
    """Union distinct of new requests and the saved history.

    History rows are not filtered by scope again. Merging the result with
    the same logs again gives the same rows, so reruns change nothing.
    """
    return new_requests.select(*REQUEST_COLUMNS).unionByName(history.select(*REQUEST_COLUMNS)).distinct()


def successful(requests: DataFrame) -> DataFrame:
    """Requests that count as use: status below 400 (redirects, 304 included)."""
    return requests.filter(F.col("status_code") < 400)


def failed(requests: DataFrame) -> DataFrame:
    """Requests that failed: status 400 or above, full path kept."""
    return requests.filter(F.col("status_code") >= 400)


def with_served_path(requests: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Add the store path a request served: the scope prefix removed once."""
    return requests.withColumn("served_path", strip_prefix_once(F.col("asset"), log_scope))


def duplicate_request_counts(parsed: DataFrame) -> DataFrame:
    """Per path: parsed records, distinct requests, and the duplicates between.

    Counts per distinct request first, so the per-path step sees one row per
    request and a hot path is combined on the map side.
    """
    per_request = parsed.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_request.groupBy("asset")
        .agg(F.sum("n").alias("parsed"), F.count(F.lit(1)).alias("unique_requests"))
        .withColumn("duplicates", F.col("parsed") - F.col("unique_requests"))
    )


def log_file_statistics(annotated: DataFrame) -> DataFrame:
    """Per log file: lines, parsed and rejected lines, and the parsed time range."""
    kept = F.col("reason").isNull()
    return (
        annotated.groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(kept).alias("parsed"),
            F.min(F.when(kept, F.col("ts"))).alias("first_request"),
            F.max(F.when(kept, F.col("ts"))).alias("last_request"),
        )
        .withColumn("rejected", F.col("lines") - F.col("parsed"))
        .select("log_file", "lines", "parsed", "rejected", "first_request", "last_request")
    )


def late_log_files(annotated: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Files delivered more than ``max_delay_seconds`` after their latest request."""
    kept = F.col("reason").isNull()
    per_file = annotated.groupBy("log_file").agg(
        F.max("file_modified").alias("delivered"),
        F.max(F.when(kept, F.col("ts"))).alias("latest_request"),
    )
    delay = F.floor((F.unix_micros("delivered") - F.unix_micros("latest_request")) / 1_000_000).cast("bigint")
    return (
        per_file.filter(F.col("latest_request").isNotNull())
        .withColumn("delay_seconds", delay)
        .filter(F.col("delay_seconds") > max_delay_seconds)
    )


def log_delivery_gaps(lines: DataFrame, history: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Periods of over ``min_gap_seconds`` for which no log line or saved request exists.

    No such gap fits into a slot as long as the shortest gap, so the first and
    last time of each slot are enough. Only they are put in order: one row for
    each slot of the calendar, however many lines there are.
    """
    times = lines.select(logged_time(F.col("line")).alias("ts")).unionByName(history.select("ts"))
    slot = F.floor(F.unix_micros("ts") / F.lit(min_gap_seconds * 1_000_000))
    slots = times.filter(F.col("ts").isNotNull()).groupBy(slot.alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    ends = slots.select(F.lag("last").over(Window.orderBy("slot")).alias("gap_start"), F.col("first").alias("gap_end"))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return ends.filter(micros > min_gap_seconds * 1_000_000).withColumn(
        "gap_seconds", F.floor(micros / 1_000_000).cast("bigint")
    )


def hourly_request_profile(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour of day, split into successes and failures."""
    return requests.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") < 400).alias("successes"),
        F.count_if(F.col("status_code") >= 400).alias("failures"),
    )


def scope_mismatch_requests(requests: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Paths that contain the scope without starting with it, never matched."""
    asset = F.col("asset")
    return (
        requests.filter(asset.contains(log_scope) & ~asset.startswith(log_scope))
        .groupBy("asset")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") < 400).alias("successes"),
        )
    )
