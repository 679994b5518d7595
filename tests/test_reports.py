"""Report operators on small tables built here."""

from pyspark.sql import functions as F

from edgetally.operators import failures as fl
from edgetally.operators import reports as rp
from edgetally.operators import requests as rq
from edgetally.operators import usage as us
from edgetally.operators.ranking import with_position
from tests.builders import inventory_df, keys_df, lines_df, log_line, requests_df, utc


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_distinct_collapses_lines_differing_only_in_request_id(spark):
    lines = [log_line(request_id="R1"), log_line(request_id="R2", client=""),
             log_line(time="06/Mar/2024:10:15:00 +0000")]
    new = rq.distinct_requests(rq.parsed_requests(rq.annotate_lines(lines_df(spark, lines))))
    assert new.count() == 2


def test_same_instant_in_other_offset_is_one_request(spark):
    lines = [log_line(), log_line(time="05/Mar/2024:11:15:00 +0100")]
    new = rq.distinct_requests(rq.parsed_requests(rq.annotate_lines(lines_df(spark, lines))))
    assert new.count() == 1


def test_successes_and_failures_split_at_400(spark):
    reqs = requests_df(spark, [("GET", f"site/a{s}.js", utc(2024, 3, 5), s) for s in (200, 304, 399, 400, 404)])
    assert rq.successful(reqs).count() == 3
    assert rq.failed(reqs).count() == 2


def test_prefix_removed_once_and_only_at_start(spark):
    reqs = requests_df(spark, [("GET", p, utc(2024, 3, 5), 200) for p in ("site/site/a.js", "mirror/site/a.js", "site/b.js?x=1")])
    served = rows(rq.with_served_path(reqs, "site/"), "served_path")
    assert served == [("b.js?x=1",), ("mirror/site/a.js",), ("site/a.js",)]
    assert rows(rq.with_served_path(reqs, ""), "served_path")[0] == ("mirror/site/a.js",)


def test_merge_keeps_null_method_rows_once_and_is_idempotent(spark):
    new = requests_df(spark, [("GET", "site/a.js", utc(2024, 3, 5), 200)])
    hist = requests_df(spark, [(None, "site/a.js", utc(2024, 3, 5), 200), (None, "site/a.js", utc(2024, 3, 5), 200),
                               ("GET", "qa-env/a.js", utc(2024, 3, 4), 200)])
    merged = rq.merge_history(new, hist)
    assert merged.count() == 3
    assert rq.merge_history(new, merged).count() == 3


def test_dense_days_include_days_with_only_unknown_successes(spark):
    reqs = requests_df(spark, [
        ("GET", "site/a", utc(2024, 3, 2, 9), 200),
        ("GET", "site/b", utc(2024, 3, 2, 10), 200),
        ("GET", "site/b", utc(2024, 3, 1, 10), 200),
        ("GET", "site/zzz", utc(2024, 3, 3, 10), 200),
        ("GET", "site/a", utc(2024, 3, 4, 10), 404),
    ])
    dense = us.daily_usage_dense(reqs, keys_df(spark, ["a", "b"]), "site/")
    got = rows(dense.select(F.date_format("day", "dd").alias("d"), "asset", "request_count"), "d", "asset", "request_count")
    assert got == [("01", "a", 0), ("01", "b", 1), ("02", "a", 1), ("02", "b", 1), ("03", "a", 0), ("03", "b", 0)]


def test_totals_list_every_key_and_sum_equals_known(spark):
    reqs = requests_df(spark, [
        ("GET", "site/a", utc(2024, 3, 1), 200), ("GET", "site/a", utc(2024, 3, 2), 304),
        ("GET", "site/b?v=1", utc(2024, 3, 1), 200), ("GET", "site/site/c", utc(2024, 3, 1), 200),
    ])
    keys = keys_df(spark, ["a", "b", "site/c", "folder/"])
    totals = us.usage_totals(reqs, keys, "site/")
    assert rows(totals, "asset", "request_count") == [("a", 2), ("b", 0), ("folder/", 0), ("site/c", 1)]
    assert us.known_asset_requests(reqs, keys, "site/").count() == 3
    assert rows(us.unknown_asset_paths(reqs, keys, "site/"), "served_path", "request_count") == [("b?v=1", 1)]
    assert rows(us.query_string_requests(reqs, keys, "site/"), "asset", "query_requests") == [("b", 1)]


def test_failure_counts_and_merge(spark):
    reqs = requests_df(spark, [("GET", "a", utc(2024, 3, 1), 200), ("GET", "a", utc(2024, 3, 1), 404),
                               ("GET", "b", utc(2024, 3, 1), 500)])
    counts = fl.failure_counts(rq.failed(reqs))
    assert rows(counts, "asset", "failure_code", "failure_count") == [("a", 404, 1), ("b", 500, 1)]
    earlier = spark.createDataFrame([("a", 404, 2), ("a", 404, 1), ("c", 403, 5)], "asset string, failure_code int, failure_count bigint")
    merged = fl.merge_failure_counts(counts, earlier)
    assert rows(merged, "asset", "failure_code", "failure_count") == [("a", 404, 4), ("b", 500, 1), ("c", 403, 5)]


def test_positions_are_consecutive_across_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 97).alias("request_count"), F.format_string("k%05d", "id").alias("asset")
    )
    ranked = us.ranked_usage_totals(df.repartition(11))
    expected = df.orderBy(F.col("request_count").desc(), "asset").collect()
    got = ranked.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [r.asset for r in got] == [r.asset for r in expected]


def test_top_rows_break_ties_by_asset(spark):
    totals = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 0)], "asset string, request_count bigint")
    assert rows(us.top_assets(totals, 2), "position", "asset") == [(1, "a"), (2, "b")]


def test_report_maps_total_is_ordered_and_empty_without_successes(spark):
    reqs = requests_df(spark, [("GET", "site/b", utc(2024, 3, 1), 200), ("GET", "site/b", utc(2024, 3, 2), 200),
                               ("GET", "site/a", utc(2024, 3, 2), 200)])
    keys = keys_df(spark, ["a", "b", "c"])
    maps = rp.usage_report_maps(us.daily_usage_dense(reqs, keys, "site/"))
    total = maps.filter("id = 'total'").select(F.to_json("asset_access_count")).first()[0]
    assert total == '{"b":2,"a":1,"c":0}'
    assert maps.count() == 3
    doc = rp.totals_document(maps).first().doc
    assert doc == '{"id":"total","assetAccessCount":{"b":2,"a":1,"c":0}}'
    none = rp.usage_report_maps(us.daily_usage_dense(requests_df(spark, []), keys, "site/"))
    assert [(r.id, dict(r.asset_access_count)) for r in none.collect()] == [("total", {})]


def test_days_do_not_depend_on_session_time_zone(spark):
    reqs = requests_df(spark, [("GET", "site/a", utc(2024, 3, 1, 23, 30), 200)])
    keys = keys_df(spark, ["a"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        got = us.daily_usage(reqs, keys, "site/").select(F.date_format("day", "yyyy-MM-dd")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2024-03-01"


def test_flatten_keeps_null_counts_and_drops_empty_reports(spark):
    reports = spark.createDataFrame(
        [("total", [("a", 3), ("b", None)]), ("2025-05-18", [])],
        "report_id string, asset_access_count array<struct<asset:string,request_count:bigint>>",
    )
    assert rows(rp.usage_report_flatten(reports), "report_id", "asset", "request_count") == [("total", "a", 3), ("total", "b", None)]


def test_size_outliers_against_a_brute_force_median(spark):
    from statistics import median_low

    sizes = {"js/a.js": 100, "js/b.js": 120, "js/c.js": 110, "js/big.js": 2000, "css/x.css": 50,
             "css/y.css": 60, "css/huge.css": 900, "folder/": 0}
    inventory = spark.createDataFrame(
        [(k, v, utc(2024, 1, 1), "e", "STANDARD") for k, v in sizes.items()],
        "asset_key string, size_bytes bigint, last_modified timestamp, etag string, storage_class string",
    )
    totals = spark.createDataFrame([("js/big.js", 7)], "asset string, request_count bigint")
    got = sorted((r.asset, r.type_median_bytes, r.request_count) for r in us.asset_size_outliers(inventory, totals).collect())
    js = median_low([100, 120, 110, 2000])
    css = median_low([50, 60, 900])
    assert got == [("css/huge.css", css, 0), ("js/big.js", js, 7)]


def _history(spark):
    """Made-up requests: app.js is in use, old.js was last served before its removal."""
    return requests_df(spark, [
        ("GET", "site/app.js", utc(2024, 3, 1, 8), 200),
        ("GET", "site/app.js", utc(2024, 3, 1, 9), 304),
        ("GET", "site/app.js", utc(2024, 3, 20), 200),
        ("GET", "site/app.js", utc(2024, 3, 21), 404),
        ("GET", "site/old.js", utc(2024, 1, 5), 200),
        ("GET", "site/old.js?v=2", utc(2024, 1, 5), 404),
        ("GET", "site/old.js", utc(2024, 1, 6), 403),
        ("GET", "site/old.js?v=2", utc(2024, 1, 7), 404),
        ("GET", "site/unlisted.js", utc(2024, 3, 2), 200),
        ("GET", "site/never.js", utc(2024, 3, 2), 404),
    ])


def test_served_times_and_cached_share_of_listed_assets(spark):
    merged, keys = _history(spark), keys_df(spark, ["app.js", "old.js", "never.js"])
    served = us.asset_first_last_served(merged, keys).select("asset", "days_served", "request_count")
    assert sorted(map(tuple, served.collect())) == [("app.js", 2, 3), ("old.js", 1, 1)]
    share = us.not_modified_share(merged, keys)
    assert sorted((r.asset, r.successes, r.not_modified) for r in share.collect()) == [("app.js", 3, 1), ("old.js", 1, 0)]


def test_stale_window_includes_its_start_and_not_its_end(spark):
    merged, keys = _history(spark), keys_df(spark, ["app.js", "old.js", "never.js"])

    def stale(as_of):
        return sorted(r.asset for r in us.stale_assets(merged, keys, as_of, 10).collect())

    assert stale(utc(2024, 3, 30)) == ["never.js", "old.js"]
    assert stale(utc(2024, 3, 31)) == ["app.js", "never.js", "old.js"]
    assert stale(utc(2024, 3, 20)) == ["app.js", "never.js", "old.js"]
    assert stale(utc(2024, 1, 5)) == ["app.js", "never.js", "old.js"]


def test_unused_since_last_write_counts_only_earlier_successes(spark):
    merged = _history(spark)
    for modified, expected in (
        (utc(2024, 3, 20), [("old.js", 1)]),
        (utc(2024, 3, 20, 0, 0, 1), [("app.js", 3), ("old.js", 1)]),
    ):
        found = us.unused_since_deploy(merged, inventory_df(spark, ["app.js", "old.js"], modified=modified))
        assert sorted((r.asset, r.served_before) for r in found.collect()) == expected


def test_broken_paths_failed_after_their_last_success(spark):
    found = fl.broken_asset_paths(_history(spark)).select("path", "failures_since")
    assert sorted(map(tuple, found.collect())) == [("site/app.js", 1), ("site/old.js", 2)]
