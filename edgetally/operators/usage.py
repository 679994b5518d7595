"""Usage of the inventory's assets by successful requests.

Counting follows one rule throughout: count per served path first, then
match the (much smaller) counts with the inventory. The aggregation combines
on the map side, so a path that carries a third of all traffic becomes one
row per task before any join, and the join itself never sees a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.config import DEFAULT_LOG_SCOPE
from edgetally.functions.dates import month_start, utc_day
from edgetally.functions.text import file_type, last_segment, percent_decoded, strip_prefix_once
from edgetally.operators.ranking import top_rows, with_position
from edgetally.operators.requests import from_bot, successful, with_referrer_host, with_served_path
from edgetally.schemas import REQUEST_COLUMNS


def scoped_inventory(keys: DataFrame, asset_scope: str) -> DataFrame:
    """Keys containing ``asset_scope`` literally; the empty scope keeps all."""
    if not asset_scope:
        return keys
    return keys.filter(F.col("asset").contains(asset_scope))


def of_listed_assets(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``counts`` whose ``asset`` is an inventory key.

    An inner join on distinct keys, because the optimiser moves a semi join
    below the aggregation, where single requests of a hot asset would meet.
    """
    return counts.join(keys.select("asset").distinct(), "asset")


def served_successes(merged: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Successful requests with their served path."""
    return with_served_path(successful(merged), log_scope)


def known_asset_requests(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Successes whose served path is an inventory key (exact, case-sensitive)."""
    inv = keys.select(F.col("asset").alias("served_path"))
    return served_successes(merged, log_scope).join(inv, "served_path", "left_semi").select(
        "request_type", "asset", "ts", "status_code", "served_path"
    )


def success_counts(merged: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Successes per served path (known or not)."""
    return served_successes(merged, log_scope).groupBy("served_path").agg(F.count(F.lit(1)).alias("request_count"))


def unknown_asset_paths(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Successes per served path that matches no inventory key."""
    inv = keys.select(F.col("asset").alias("served_path"))
    return success_counts(merged, log_scope).join(inv, "served_path", "left_anti")


def usage_totals(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Every inventory key with its successful requests over all time, zeros included."""
    counts = success_counts(merged, log_scope).withColumnRenamed("served_path", "asset")
    return keys.select("asset").join(counts, "asset", "left").select(
        "asset", F.coalesce(F.col("request_count"), F.lit(0)).cast("bigint").alias("request_count")
    )


def usage_order() -> list:
    """Most used first, ties broken by asset ascending (code point order)."""
    return [F.col("request_count").desc(), F.col("asset").asc()]


def ranked_usage_totals(totals: DataFrame) -> DataFrame:
    """Totals with their place, most used first, ties by asset ascending."""
    return with_position(totals, usage_order())


def top_assets(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used assets, ties at the boundary broken by asset."""
    return top_rows(totals, usage_order(), k)


def unused_assets(totals: DataFrame) -> DataFrame:
    """Inventory keys no successful request ever served."""
    return totals.filter(F.col("request_count") == 0).select("asset")


def day_path_counts(merged: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Successes per UTC day and served path, known or not."""
    return (
        served_successes(merged, log_scope)
        .groupBy(utc_day("ts").alias("day"), F.col("served_path").alias("asset"))
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def daily_usage(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Known successes per UTC day and asset; pairs without a success are absent."""
    per_day = day_path_counts(merged, log_scope)
    return of_listed_assets(per_day, keys).select("day", "asset", "request_count")


def daily_usage_dense(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Every inventory key on every UTC day that has a success, zero by default.

    The days come from the same (day, path) counts as the daily usage, so
    the aggregation runs once and its exchange is reused. A scalar subquery
    gathers them into one array whose size is bounded by the calendar (one
    entry per day), not by the traffic; each key then expands into those
    days, which is exactly the requested output, and the day counts are
    joined on (day, asset).
    """
    per_day = day_path_counts(merged, log_scope)
    days = per_day.agg(F.array_sort(F.collect_set("day")).alias("days")).scalar()
    grid = keys.select("asset", F.explode(days).alias("day"))
    return grid.join(per_day, ["day", "asset"], "left").select(
        "day", "asset", F.coalesce(F.col("request_count"), F.lit(0)).cast("bigint").alias("request_count")
    )


def monthly_usage(daily: DataFrame) -> DataFrame:
    """Daily counts summed per UTC month (first day of the month) and asset."""
    return daily.groupBy(month_start("day").alias("month"), "asset").agg(
        F.sum("request_count").cast("bigint").alias("request_count")
    )


def usage_rollup(daily: DataFrame) -> DataFrame:
    """Day-and-asset counts with per-day, per-asset and overall subtotals."""
    return daily.cube("day", "asset").agg(F.sum("request_count").cast("bigint").alias("request_count"))


def daily_distinct_assets(daily: DataFrame) -> DataFrame:
    """Per day: how many known assets were served, and the day's total."""
    return daily.groupBy("day").agg(
        F.count(F.lit(1)).alias("assets_served"),
        F.sum("request_count").cast("bigint").alias("request_count"),
    )


def asset_first_last_served(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Per served key: first and last success, days served, successes.

    Counts per (asset, day) first, so the distinct-day count needs no
    expansion and a hot asset is combined on the map side.
    """
    per_day = served_successes(merged, log_scope).groupBy("served_path", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    per_path = per_day.groupBy(F.col("served_path").alias("asset")).agg(
        F.min("lo").alias("first_served"),
        F.max("hi").alias("last_served"),
        F.count(F.lit(1)).alias("days_served"),
        F.sum("n").cast("bigint").alias("request_count"),
    )
    return of_listed_assets(per_path, keys)


def stale_assets(
    merged: DataFrame, keys: DataFrame, as_of: datetime, idle_days: int = 30, log_scope: str = DEFAULT_LOG_SCOPE
) -> DataFrame:
    """Keys with no success in [as_of - idle_days, as_of), with the last one before."""
    start = as_of - timedelta(days=idle_days)
    per_path = (
        served_successes(merged, log_scope)
        .filter(F.col("ts") < F.lit(as_of))
        .groupBy(F.col("served_path").alias("asset"))
        .agg(F.max("ts").alias("last_served"))
    )
    return (
        keys.select("asset")
        .join(per_path, "asset", "left")
        .filter(F.col("last_served").isNull() | (F.col("last_served") < F.lit(start)))
    )


def not_modified_share(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Per served key: successes, those answered 304, and their share."""
    per_path = (
        served_successes(merged, log_scope)
        .groupBy(F.col("served_path").alias("asset"))
        .agg(F.count(F.lit(1)).alias("successes"), F.count_if(F.col("status_code") == 304).alias("not_modified"))
    )
    return of_listed_assets(per_path, keys).withColumn(
        "share", F.col("not_modified") / F.col("successes")
    )


def asset_transfer_estimate(merged: DataFrame, inventory: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Per key: full-content (200) successes and those times the object size."""
    full = (
        served_successes(merged, log_scope)
        .filter(F.col("status_code") == 200)
        .groupBy(F.col("served_path").alias("asset_key"))
        .agg(F.count(F.lit(1)).alias("full_responses"))
    )
    n = F.coalesce(F.col("full_responses"), F.lit(0)).cast("bigint")
    return inventory.select("asset_key", "size_bytes").join(full, "asset_key", "left").select(
        F.col("asset_key").alias("asset"), n.alias("full_responses"), (n * F.col("size_bytes")).cast("bigint").alias("bytes_estimate")
    )


def unused_since_deploy(merged: DataFrame, inventory: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Keys with no success at or after their last write, with the successes before it.

    When a path's latest success is older than the last write, all its
    successes are, so one row per path is enough.
    """
    per_path = (
        served_successes(merged, log_scope)
        .groupBy(F.col("served_path").alias("asset_key"))
        .agg(F.max("ts").alias("last_served"), F.count(F.lit(1)).alias("n"))
    )
    return (
        inventory.select("asset_key", "last_modified")
        .join(per_path, "asset_key", "left")
        .filter(F.col("last_served").isNull() | (F.col("last_served") < F.col("last_modified")))
        .select(
            F.col("asset_key").alias("asset"),
            "last_modified",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("served_before"),
        )
    )


def usage_by_asset_type(totals: DataFrame) -> DataFrame:
    """Per file type: stored keys, their requests and how many were never served."""
    return totals.groupBy(file_type("asset").alias("asset_type")).agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("request_count").cast("bigint").alias("request_count"),
        F.count_if(F.col("request_count") == 0).alias("unused"),
    )


def single_day_usage(merged: DataFrame, keys: DataFrame, only_day: date, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Usage totals of one UTC day; the day is an argument so runs repeat."""
    return usage_totals(merged.filter(utc_day("ts") == F.lit(only_day)), keys, log_scope)


def query_string_requests(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Per key: successes that missed it only because of a query string."""
    with_query = (
        served_successes(merged, log_scope)
        .filter(F.col("served_path").contains("?"))
        .groupBy(F.substring_index("served_path", "?", 1).alias("asset"))
        .agg(F.count(F.lit(1)).alias("query_requests"))
    )
    return of_listed_assets(with_query, keys)


def inventory_scope_mismatch(merged: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Keys stored under the scope prefix, with the successes they miss."""
    under = keys.filter(F.col("asset").startswith(log_scope)).select(
        "asset", strip_prefix_once(F.col("asset"), log_scope).alias("stripped_key")
    )
    counts = success_counts(merged, log_scope).withColumnRenamed("served_path", "stripped_key")
    return under.join(counts, "stripped_key", "left").select(
        "asset", "stripped_key", F.coalesce(F.col("request_count"), F.lit(0)).cast("bigint").alias("missed_requests")
    )


def known_asset_referrers(annotated: DataFrame, keys: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Per known asset and referring host: distinct successful requests in the logs.

    Shows which pages still load an asset before it is removed. Requests
    are counted once per referring host, so retries logged twice count once.
    """
    kept = with_referrer_host(annotated).filter(F.col("reason").isNull())
    requests = kept.select("request_type", "asset", "ts", "status_code", "referrer_host").distinct()
    per_host = (
        with_served_path(successful(requests), log_scope)
        .groupBy(F.col("served_path").alias("asset"), "referrer_host")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    return of_listed_assets(per_host, keys)


def bot_only_assets(
    annotated: DataFrame, keys: DataFrame, bot_terms: Sequence[str], log_scope: str = DEFAULT_LOG_SCOPE
) -> DataFrame:
    """Known assets whose successful log lines all come from bots, with their distinct requests."""
    served = successful(annotated.filter(F.col("reason").isNull())).withColumn("bot", from_bot(F.col("line"), bot_terms))
    requests = served.groupBy(*REQUEST_COLUMNS).agg(F.min("bot").alias("bot"))
    per_path = with_served_path(requests, log_scope).groupBy(F.col("served_path").alias("asset")).agg(
        F.min("bot").alias("only_bots"), F.count(F.lit(1)).alias("request_count"), F.max("ts").alias("last_served")
    )
    return of_listed_assets(per_path.filter("only_bots"), keys).drop("only_bots")


def asset_size_outliers(inventory: DataFrame, totals: DataFrame, factor: float = 4.0) -> DataFrame:
    """Stored assets larger than ``factor`` times the median size of their file type.

    The median per type comes from a percentile sketch, so a type holding a
    large share of the store is never gathered whole; the per-type table has
    one row per file type. Usage totals show whether an oversized asset is
    worth splitting or can simply go.
    """
    typed = inventory.select(F.col("asset_key").alias("asset"), "size_bytes").withColumn("asset_type", file_type("asset"))
    medians = typed.filter(F.col("size_bytes") > 0).groupBy("asset_type").agg(
        F.percentile_approx("size_bytes", 0.5, 10_000).alias("type_median_bytes")
    )
    return (
        typed.join(medians, "asset_type")
        .filter(F.col("size_bytes") > F.col("type_median_bytes") * factor)
        .join(totals.select("asset", "request_count"), "asset", "left")
        .select(
            "asset", "asset_type", "size_bytes", "type_median_bytes",
            F.coalesce(F.col("request_count"), F.lit(0)).cast("bigint").alias("request_count"),
        )
    )


def asset_removal_plan(
    merged: DataFrame, inventory: DataFrame, references: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE
) -> DataFrame:
    """Whether each stored asset can be deleted: nothing requests it and no template loads it.

    A request uses an asset under any form of its path: as logged, without
    its query string, or percent-decoded, with or without the scope prefix on
    either side. Requests are counted per logged path before they are matched.
    """
    paths = successful(merged).groupBy(F.col("asset").alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), F.max("ts").alias("latest")
    )
    plain = F.substring_index("path", "?", 1)
    forms = F.array_compact(F.array("path", plain, percent_decoded(plain)))
    served = paths.select("*", F.explode(F.array_distinct(F.transform(forms, lambda f: strip_prefix_once(f, log_scope)))).alias("form"))
    assets = inventory.filter(~F.col("asset_key").endswith("/")).select(F.col("asset_key").alias("asset"), "size_bytes")
    names = assets.select(
        "asset", F.explode(F.array_distinct(F.array("asset", strip_prefix_once("asset", log_scope)))).alias("form")
    )
    usage = (
        served.join(names, "form")
        .dropDuplicates(["asset", "path"])
        .groupBy("asset")
        .agg(F.sum("requests").alias("request_count"), F.max("latest").alias("last_served"))
    )
    loaded = references.groupBy("name").agg(F.count(F.lit(1)).alias("reference_count"))
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("request_count", "reference_count")}
    return (
        assets.withColumn("name", last_segment("asset"))
        .join(usage, "asset", "left")
        .join(loaded, "name", "left")
        .withColumns(counts)
        .select(
            "asset", "size_bytes", "request_count", "last_served", "reference_count",
            ((F.col("request_count") == 0) & (F.col("reference_count") == 0)).alias("removable"),
        )
    )
