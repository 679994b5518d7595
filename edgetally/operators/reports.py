"""Usage reports in the nested document form: an id and an asset-to-count map.

The long-form tables (day, asset, count) are the scalable interface. The
nested reports hold one map per report, so each report's entries meet in one
group; a report's size is bounded by the inventory, not by the traffic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.config import DEFAULT_LOG_SCOPE
from edgetally.operators.ranking import with_position
from edgetally.operators.usage import day_path_counts, usage_order
from edgetally.sources.missing import read_or_empty

TOTAL_REPORT_ID = "total"
_DOCUMENT_START = f'{{"id":"{TOTAL_REPORT_ID}","assetAccessCount":{{'


def usage_report_flatten(reports: DataFrame) -> DataFrame:
    """One row per report and entry; null counts stay null, empty reports vanish."""
    return reports.select("report_id", F.inline("asset_access_count")).select(
        "report_id", "asset", F.col("request_count").cast("bigint").alias("request_count")
    )


def earlier_total(reports: DataFrame) -> DataFrame:
    """Entries of the cumulative ``total`` report; a null count counts as 0."""
    return (
        usage_report_flatten(reports.filter(F.col("report_id") == TOTAL_REPORT_ID))
        .select("asset", F.coalesce(F.col("request_count"), F.lit(0)).alias("request_count"))
    )


def usage_report_differences(
    reports: DataFrame, merged: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE
) -> DataFrame:
    """Counts of the daily reports that the requests don't bear out.

    Reports whose id is no date are left out. Assets that a report doesn't list
    were not stored then and give no row.
    """
    is_day = F.col("report_id").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.when(is_day, F.col("report_id").try_cast("date"))
    reported = (
        usage_report_flatten(reports)
        .select(day.alias("day"), "asset", "request_count")
        .filter("day is not null and asset is not null")
        .groupBy("day", "asset")
        .agg(F.coalesce(F.sum("request_count"), F.lit(0)).alias("reported"))
    )
    counted = day_path_counts(merged, log_scope)
    return (
        reported.join(counted, ["day", "asset"], "left")
        .select("day", "asset", "reported", F.coalesce("request_count", F.lit(0)).alias("recounted"))
        .filter("reported != recounted")
    )


def merged_usage_totals(totals: DataFrame, reports: DataFrame) -> DataFrame:
    """This run's totals plus the earlier total report, for logs that do not overlap."""
    combined = (
        totals.select("asset", "request_count")
        .unionByName(earlier_total(reports))
        .groupBy("asset")
        .agg(F.sum("request_count").cast("bigint").alias("request_count"))
    )
    return with_position(combined, usage_order())


def _ordered_map(entries: DataFrame) -> Column:
    """Aggregate (asset, request_count) rows into a map ordered high to low."""
    packed = F.array_sort(
        F.collect_list(F.struct((-F.col("request_count")).alias("k"), F.col("asset"), F.col("request_count")))
    )
    return F.map_from_entries(F.transform(packed, lambda e: F.struct(e["asset"], e["request_count"])))


def usage_report_maps(dense: DataFrame) -> DataFrame:
    """One report per day with any success, plus the cumulative ``total`` report.

    Day maps hold every inventory key (zeros included); the total map is
    ordered by count descending, then key. With no successes there are no
    day reports and the total map is empty.
    """
    day_maps = dense.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("asset", "request_count"))).alias("asset_access_count")
    ).select(F.date_format("day", "yyyy-MM-dd").alias("id"), "asset_access_count")
    sums = dense.groupBy("asset").agg(F.sum("request_count").cast("bigint").alias("request_count"))
    return day_maps.unionByName(total_report(sums))


def total_report(totals: DataFrame, has_success: Column | None = None) -> DataFrame:
    """One ``total`` report row mapping keys to counts, ordered high to low.

    ``has_success`` (an EXISTS subquery) empties the map when the run saw no
    successful request, as the daily reports it sums would be absent.
    """
    entries = totals if has_success is None else totals.filter(has_success)
    return entries.agg(_ordered_map(entries).alias("asset_access_count")).select(
        F.lit(TOTAL_REPORT_ID).alias("id"), "asset_access_count"
    )


def totals_document(report_maps: DataFrame) -> DataFrame:
    """The ``total`` report as one JSON document, ``{id, assetAccessCount}``."""
    total = report_maps.filter(F.col("id") == TOTAL_REPORT_ID)
    return total.select(
        F.to_json(F.struct(F.col("id"), F.col("asset_access_count").alias("assetAccessCount"))).alias("doc")
    )


def totals_document_lines(ranked: DataFrame) -> DataFrame:
    """The total report as text lines (``position``, ``text``), one per asset.

    Joined in order of position, the lines are one JSON object,
    ``{id, assetAccessCount}``, from most to least used; without assets its
    map is empty. No task ever holds the whole inventory.
    """
    entry = F.to_json(F.create_map("asset", "request_count"))
    comma = F.when(F.col("position") > 1, F.lit(",")).otherwise(F.lit(""))
    entries = ranked.select(
        F.col("position").cast("bigint").alias("position"),
        F.concat(comma, entry.substr(F.lit(2), F.length(entry) - 2)).alias("text"),
    )
    ends = ranked.sparkSession.createDataFrame(
        [(0, _DOCUMENT_START), (2**62, "}}")], "position bigint, text string"
    )
    return entries.unionByName(ends)


def read_totals_document(spark: SparkSession, path: str) -> DataFrame:
    """``(asset, request_count)`` of a written totals document, one line an entry or all on one line.

    A missing document reads as empty; one that is cut short or holds
    anything else fails the job.
    """
    schema = "asset string, request_count bigint"
    text = read_or_empty(spark, T.StructType([T.StructField("value", T.StringType())]), lambda: spark.read.text(path))
    if not text.columns or text.isEmpty():
        return spark.createDataFrame([], schema)
    opened, closed = F.col("value").startswith(_DOCUMENT_START), F.col("value").endswith("}}")
    ends = text.agg(F.count_if(opened).alias("opened"), F.count_if(closed).alias("closed")).first()
    if (ends.opened, ends.closed) != (1, 1):
        raise ValueError(f"not a whole totals document: {path}")
    inner = F.when(opened, F.substr("value", F.lit(len(_DOCUMENT_START) + 1))).otherwise(F.col("value"))
    inner = F.when(closed, F.substr(inner, F.lit(1), F.length(inner) - 2)).otherwise(inner)
    entries = F.from_json(
        F.concat(F.lit("{"), F.regexp_replace(inner, "^,", ""), F.lit("}")), "map<string,bigint>", {"mode": "FAILFAST"}
    )
    return text.select(F.explode(entries).alias("asset", "request_count"))


def added_totals(*totals: DataFrame) -> DataFrame:
    """Usage totals added up per asset; a null count counts as 0."""
    rows = reduce(DataFrame.unionByName, (t.select("asset", "request_count") for t in totals))
    count = F.coalesce(F.sum("request_count"), F.lit(0)).cast("bigint")
    return rows.groupBy("asset").agg(count.alias("request_count"))
