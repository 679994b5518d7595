"""Outdated versions, delivery gaps, bots and report checks, worked by hand on made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

import edgetally.operators.reports as rp
import edgetally.operators.requests as rq
import edgetally.operators.usage as us
import edgetally.operators.versions as vs
from edgetally.functions.versions import name_family, path_family
from edgetally.schemas import INVENTORY_SCHEMA, USAGE_REPORT_SCHEMA
from edgetally.sources.logs import read_log_store
from edgetally.sources.tables import read_table
from edgetally.plans.inputs import JobInputs
from tests.builders import keys_df, lines_df, log_line, requests_df, utc


def stored(spark, modified):
    return spark.createDataFrame([(k, 1, utc(2024, *at), "e", "STANDARD") for k, at in modified.items()], INVENTORY_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name, family", [
    ("app-1.4.2.js", "app-js"), ("app.3f9a2c.js", "app-js"), ("app-v2.js", "app-js"), ("app.min.js", "app-min-js"),
    ("1.2.js", "1-js"), ("app-facade.js", "app-facade-js"), ("app-12ab.js", "app-12ab-js"), ("app-ABC123.js", "app-ABC123-js"),
    ("app--1.js", "app--js"), ("", ""), ("v2", "v2"),
])
def test_name_families(spark, name, family):
    assert spark.range(1).select(name_family(F.lit(name))).first()[0] == family


def test_versions_lie_in_one_folder(spark):
    found = spark.createDataFrame([("a/b-1.js",), ("b-1.js",), ("a/c/b-1.js",)], "k string").select(path_family("k"))
    assert [r[0] for r in found.collect()] == ["a/b-js", "b-js", "a/c/b-js"]


def test_requests_for_old_versions(spark):
    inventory = stored(spark, {"js/a-1.js": (1, 1), "js/a-2.js": (2, 1), "js/a-3.js": (3, 1), "js/b.js": (1, 1), "css/a-9.js": (9, 1)})
    requests = requests_df(spark, [
        ("GET", "site/js/a-1.js", utc(2024, 1, 15), 200),      # before the next version
        ("GET", "site/js/a-1.js?x=1", utc(2024, 2, 1), 200),   # from its first second on
        ("GET", "site/js/a-1.js", utc(2024, 4, 1), 404),
        ("GET", "site/js/a-0.js", utc(2024, 1, 2), 404),       # no longer stored
        ("GET", "site/js/a-3.js", utc(2024, 5, 1), 200),       # the newest version
        ("GET", "site/js/b.js", utc(2024, 5, 1), 200),         # the only one
    ])
    found = vs.outdated_asset_requests(requests, inventory).select(
        "path", "replacement", F.month("superseded_at"), "requests", "failures", F.month("last_requested")
    )
    assert rows(found) == [("js/a-0.js", "js/a-3.js", 1, 1, 1, 1), ("js/a-1.js", "js/a-3.js", 2, 2, 1, 4)]


def test_references_to_old_versions(spark):
    inventory = stored(spark, {"x/a-1.js": (1, 1), "y/a-2.js": (2, 1), "x/a-2.js": (2, 1), "b-1.js": (1, 1), "c.js": (1, 1)})
    refs = spark.createDataFrame(
        [("r", "f", n, "line", name) for n, name in enumerate(["a-1.js", "a-2.js", "a-0.js", "b-1.js", "c.js", "gone.js"])],
        "repository string, filepath string, linenumber int, line string, name string",
    )
    found = vs.script_reference_updates(refs, inventory).select("name", "stored", "replacement")
    assert rows(found) == [("a-0.js", False, "x/a-2.js"), ("a-1.js", True, "x/a-2.js")]


def test_delivery_gaps(spark):
    times = ["01:00:00", "01:59:59", "02:59:59", "04:00:00", "09:30:00"]
    lines = [log_line(time=f"05/Mar/2024:{t} +0000", operation="REST.PUT.OBJECT") for t in times] * 2
    lines += ["no time", 'x ]05/Mar/2024:07:00:00 +0000[ "', 'x 05/Mar/2024:07:00:00 +0000] "', "[05/Mar/2024:07:00:00 +0000]"]
    history = requests_df(spark, [("GET", "a", utc(2024, 3, 5, 8, 0, 0, 500000), 200)])
    found = rq.log_delivery_gaps(lines_df(spark, lines), history)
    clock = [F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "HH:mm") for c in ("gap_start", "gap_end")]
    assert rows(found.select(*clock, "gap_seconds")) == [("02:59", "04:00", 3601), ("04:00", "08:00", 14400), ("08:00", "09:30", 5399)]
    assert rq.log_delivery_gaps(lines_df(spark, []), requests_df(spark, [])).count() == 0


def test_assets_that_only_bots_request(spark):
    agent = lambda line, name: line.replace('"-" "-"', f'"-" "{name}"')
    lines = [
        agent(log_line(path="site/a.js"), "SomeBot/1.0"), agent(log_line(path="site/a.js", request_id="R2"), "SomeBot/1.0"),
        agent(log_line(path="site/a.js", time="06/Mar/2024:00:00:00 +0000"), "curl/8"),
        agent(log_line(path="site/b.js"), "bot"), agent(log_line(path="site/b.js"), "Browser"),
        log_line(path="site/c.js").split(' "-"')[0] + ' "bot', agent(log_line(path="site/d.js", status="404"), "bot"),
        agent(log_line(path="site/unknown.js"), "bot"),
    ]
    annotated = rq.annotate_lines(lines_df(spark, lines))
    found = us.bot_only_assets(annotated, keys_df(spark, ["a.js", "b.js", "c.js", "d.js"]), ["bot", "curl/"])
    assert rows(found.select("asset", "request_count", F.dayofmonth("last_served"))) == [("a.js", 2, 6)]


def test_reports_are_checked_against_requests(spark):
    entries = [("a.js", 2), ("b.js", None), ("c.js", 1), ("c.js", 1), (None, 7), ("d.js", 3)]
    reports = [("2024-03-05", entries), ("total", entries), ("2024-02-30", entries), ("2024-03-06", [("a.js", 0)])]
    requests = requests_df(spark, [("GET", f"site/{p}.js", utc(2024, 3, 5, h), 200) for p, h in (("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 2))])
    found = rp.usage_report_differences(spark.createDataFrame(reports, USAGE_REPORT_SCHEMA), requests)
    assert rows(found.select(F.dayofmonth("day"), "asset", "reported", "recounted")) == [(5, "b.js", 0, 1), (5, "d.js", 3, 0)]


@pytest.mark.parametrize("name", ["_part.log", ".part.log", "2024/03/_x", "_dir/x"])
def test_a_log_store_with_unreadable_names_fails(spark, scratch, name):
    for path in ("a.log", "2024/03/b", "_SUCCESS", name):
        os.makedirs(os.path.dirname(f"{scratch}/logs/{path}"), exist_ok=True)
        with open(f"{scratch}/logs/{path}", "w") as file:
            file.write("line\n")
        if path != name:
            assert read_log_store(spark, f"{scratch}/logs").count() == (2 if path != "a.log" else 1)
    with pytest.raises(ValueError, match="start with"):
        read_log_store(spark, f"{scratch}/logs")


def test_a_table_folder_without_files_is_empty(spark, scratch):
    os.makedirs(f"{scratch}/access_log_lines.parquet")
    assert JobInputs(spark, scratch).lines().count() == 0
    with pytest.raises(Exception):
        read_table(spark, scratch, "access_log_lines")
