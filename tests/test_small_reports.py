"""Reports on small made-up tables, with results worked out by hand."""

from datetime import date

from edgetally.operators import failures as fl
from edgetally.operators import reports as rp
from edgetally.operators import requests as rq
from edgetally.operators import scripts as sc
from edgetally.operators import usage as us
from tests.builders import inventory_df, requests_df, utc


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _requests(spark):
    return requests_df(spark, [
        ("GET", "site/a.js", utc(2024, 3, 1), 200),
        ("GET", "site/a.js", utc(2024, 3, 1), 200),
        ("GET", "site/a.js", utc(2024, 3, 2), 304),
        ("GET", "site/a.js", utc(2024, 3, 3), 200),
        ("GET", "site/b.js", utc(2024, 3, 1), 404),
        ("GET", "mirror/site/a.js", utc(2024, 3, 1), 200),
        ("GET", "mirror/site/a.js", utc(2024, 3, 1), 500),
        ("GET", "other/a.js", utc(2024, 3, 1), 200),
    ])


def _totals(spark):
    return spark.createDataFrame([("js/a.js", 5), ("js/b.js", 0), ("old/a.js", 2), ("js/c.js", 1), ("x.css", 3)],
                                 "asset string, request_count bigint")


def test_request_figures_per_path(spark):
    requests = _requests(spark)
    assert rows(fl.asset_failure_rates(requests), "asset", "successes", "failures", "failure_share") == [
        ("mirror/site/a.js", 1, 1, 0.5), ("other/a.js", 1, 0, 0.0), ("site/a.js", 4, 0, 0.0), ("site/b.js", 0, 1, 1.0)]
    repeated = rq.duplicate_request_counts(requests).filter("duplicates > 0")
    assert rows(repeated, "asset", "parsed", "unique_requests", "duplicates") == [("site/a.js", 4, 3, 1)]
    assert rows(rq.scope_mismatch_requests(requests, "site/"), "asset", "requests", "successes") == [("mirror/site/a.js", 2, 1)]


def test_transfer_counts_full_responses_only(spark):
    found = us.asset_transfer_estimate(_requests(spark), inventory_df(spark, ["a.js", "b.js"], size=100))
    assert rows(found, "asset", "full_responses", "bytes_estimate") == [("a.js", 3, 300), ("b.js", 0, 0)]


def test_assets_served_per_day(spark):
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    daily = spark.createDataFrame([(first, "a", 2), (first, "b", 3), (second, "a", 1)], "day date, asset string, request_count bigint")
    assert rows(us.daily_distinct_assets(daily), "day", "assets_served", "request_count") == [(first, 2, 5), (second, 1, 1)]


def test_usage_per_file_type(spark):
    found = us.usage_by_asset_type(_totals(spark))
    assert sorted((r.assets, r.request_count, r.unused) for r in found.collect()) == [(1, 3, 0), (4, 8, 1)]


def test_earlier_totals_are_added_and_ranked(spark):
    reports = spark.createDataFrame(
        [("total", [("js/b.js", 9), ("gone.js", 1), ("js/a.js", None)]), ("2024-03-01", [("js/a.js", 50)])],
        "report_id string, asset_access_count array<struct<asset:string,request_count:bigint>>",
    )
    assert rows(rp.merged_usage_totals(_totals(spark), reports), "position", "asset", "request_count") == [
        (1, "js/b.js", 9), (2, "js/a.js", 5), (3, "x.css", 3), (4, "old/a.js", 2), (5, "gone.js", 1), (6, "js/c.js", 1)]


def test_scripts_loaded_by_templates(spark):
    references = spark.createDataFrame([("a.js",), ("a.js",), ("lost.js",)], "name string")
    stored = _totals(spark).select("asset")
    matches = sc.script_assets_inventory_match(references, stored)
    assert rows(matches, "name", "reference_count", "inventory_keys") == [("a.js", 2, 2), ("lost.js", 1, 0)]
    assert rows(sc.unreferenced_served_scripts(_totals(spark), references), "asset", "request_count") == [("js/c.js", 1)]
