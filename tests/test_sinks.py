"""Writing jobs: documents, the history table, the full run and monthly runs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from edgetally.config import UsageSettings
from edgetally.operators import requests as rq
from edgetally.plans.incremental import accumulate_failure_reports, monthly_usage_runs
from edgetally.plans.usage_run import UsageRunOutputs, run_usage_job
from edgetally.sinks.documents import request_documents, write_json_arrays, write_json_lines
from edgetally.sinks.history_table import append_history, read_history
from edgetally.sources.history import read_history_json, read_history_table, usable_history
from tests.builders import inventory_df, lines_df, log_line, requests_df, utc


def as_set(df):
    cols = [F.coalesce("request_type", F.lit("<null>")), "asset", F.unix_micros("ts"), "status_code"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_history_json_round_trip_keeps_nulls_and_milliseconds(spark, scratch):
    reqs = requests_df(spark, [(None, "site/a.js", utc(2024, 3, 5, 10, 0, 0, 123000), 200),
                               ("GET", 'site/"q".js', utc(2024, 3, 5), 404)]).repartition(3)
    path = f"{scratch}/history.json"
    write_json_arrays(request_documents(reqs), path)
    for name in os.listdir(path):
        if name.startswith("part-") and os.path.getsize(os.path.join(path, name)):
            assert isinstance(json.load(open(os.path.join(path, name))), list)
    back = read_history_json(spark, path)
    assert as_set(back) == as_set(reqs)
    doc = json.loads(request_documents(reqs.filter("request_type is null")).first().doc)
    assert doc == {"requestType": None, "asset": "site/a.js", "timestamp": "2024-03-05T10:00:00.123Z", "statusCode": 200}


def _bytes_read(spark):
    """Bytes that this process has read through Hadoop's file systems."""
    return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_history_json_is_read_once_in_bounded_files(spark, scratch):
    row = F.col("id")
    reqs = spark.range(0, 20_000, numPartitions=2).select(
        F.lit("GET").alias("request_type"), F.concat(F.lit("site/"), row).alias("asset"),
        F.timestamp_seconds(row).alias("ts"), (row % 400 + 200).cast("int").alias("status_code"),
    )
    write_json_arrays(request_documents(reqs), f"{scratch}/history.json", array_chars=100_000)
    files = [f"{scratch}/history.json/{f}" for f in os.listdir(f"{scratch}/history.json") if f.startswith("part-")]
    sizes = [os.path.getsize(f) for f in files]
    assert len(files) > 10 and max(sizes) < 110_000
    assert sum(len(json.load(open(f))) for f in files) == 20_000
    before = _bytes_read(spark)
    back = read_history_json(spark, f"{scratch}/history.json").collect()
    assert _bytes_read(spark) - before < 2 * sum(sizes)
    assert sorted(back) == sorted(reqs.collect())


@pytest.mark.parametrize("status, expected", [("200", 200), ('"404"', 404), ("null", None), ("200.0", "fails"), ('"2x"', "fails")])
def test_history_json_status_is_a_whole_number(spark, scratch, status, expected):
    # A made-up document.
    with open(f"{scratch}/history.json", "w") as fh:
        fh.write(f'[{{"requestType": "GET", "asset": "a", "timestamp": "2024-03-05T10:00:00.000Z", "statusCode": {status}}}]')
    history = read_history_json(spark, f"{scratch}/history.json")
    if expected == "fails":
        with pytest.raises(Exception):
            history.collect()
    else:
        assert [r.status_code for r in history.collect()] == [expected]


def test_missing_history_is_empty_and_corrupt_history_fails(spark, scratch):
    assert read_history_json(spark, f"{scratch}/absent").count() == 0
    assert read_history_table(spark, f"{scratch}/absent").count() == 0
    bad = f"{scratch}/bad.json"
    os.makedirs(bad)
    # A made-up corrupt document.
    with open(f"{bad}/part-0.json", "w") as fh:
        fh.write('[{"requestType": "GET", "asset": "a", "timestamp": "2024-03-05T10:00:00.000Z", "statusCode": 200},')
    with pytest.raises(Exception):
        read_history_json(spark, bad).collect()


def test_failure_lines_skip_empty_write(spark, scratch):
    empty = request_documents(requests_df(spark, []))
    assert write_json_lines(empty, f"{scratch}/failed") is False
    assert not os.path.exists(f"{scratch}/failed")


def test_append_only_adds_new_rows_and_rerun_adds_nothing(spark, scratch):
    table = f"{scratch}/history"
    first = requests_df(spark, [("GET", "site/a", utc(2024, 3, 1), 200), (None, "site/b", utc(2024, 3, 2), 200)])
    assert append_history(spark, first, table).count() == 2
    again = requests_df(spark, [("GET", "site/a", utc(2024, 3, 1), 200), (None, "site/b", utc(2024, 3, 2), 200),
                                ("GET", "site/c", utc(2024, 3, 2), 404)])
    assert append_history(spark, again, table).count() == 1
    assert append_history(spark, again, table).count() == 0
    assert read_history(spark, table).count() == 3


def _document(folder):
    """The JSON object in a folder's part files, joined in name order."""
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return json.loads("".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts))


def _run(spark, root, lines, keys, history):
    outputs = UsageRunOutputs(root)
    ranked = run_usage_job(spark, lines_df(spark, lines), inventory_df(spark, keys), history, outputs, UsageSettings())
    return outputs, ranked


def test_usage_run_writes_three_outputs_and_rerun_is_stable(spark, scratch):
    lines = [log_line(path="site/a.js"), log_line(path="site/a.js", request_id="R9"),
             log_line(path="site/b.js", status="403"), log_line(path="other/a.js")]
    hist = requests_df(spark, [("GET", "site/a.js", utc(2024, 3, 1), 304)])
    outputs, ranked = _run(spark, f"{scratch}/run1", lines, ["a.js", "b.js"], hist)
    got = sorted(tuple(r) for r in ranked.collect())
    assert got == [("a.js", 2, 1), ("b.js", 0, 2)]
    assert read_history_table(spark, outputs.history).count() == 3
    assert [json.loads(r.value)["statusCode"] for r in spark.read.text(outputs.failures).collect()] == [403]
    doc = _document(outputs.totals)
    assert doc == {"id": "total", "assetAccessCount": {"a.js": 2, "b.js": 0}}
    assert list(doc["assetAccessCount"]) == ["a.js", "b.js"]
    saved = read_history_table(spark, outputs.history)
    _, rerun = _run(spark, f"{scratch}/run2", lines, ["a.js", "b.js"], saved)
    assert sorted(tuple(r) for r in rerun.collect()) == got


def test_usage_run_writes_nothing_without_inventory_or_requests(spark, scratch):
    empty_hist = requests_df(spark, [])
    outputs, ranked = _run(spark, f"{scratch}/none1", [log_line()], [], empty_hist)
    assert ranked.count() == 0 and not os.path.exists(outputs.root)
    outputs, ranked = _run(spark, f"{scratch}/none2", [log_line(status="-")], ["a.js"], empty_hist)
    assert ranked.count() == 0 and not os.path.exists(outputs.root)


def test_usage_run_without_successes_writes_empty_totals(spark, scratch):
    outputs, ranked = _run(spark, f"{scratch}/fail", [log_line(status="404")], ["app.js"], requests_df(spark, []))
    assert _document(outputs.totals) == {"id": "total", "assetAccessCount": {}}
    assert ranked.count() == 1


def test_monthly_runs_equal_one_run(spark, scratch):
    june = lines_df(spark, [log_line(path="site/a.js", time="05/Jun/2025:10:00:00 +0000")], arrived=utc(2025, 6, 6))
    july = lines_df(spark, [log_line(path="site/a.js", time="05/Jun/2025:10:00:00 +0000"),
                            log_line(path="site/a.js", time="05/Jul/2025:10:00:00 +0000")], arrived=utc(2025, 7, 6))
    hist = requests_df(spark, [("GET", "site/b.js", utc(2025, 5, 1), 200)])
    totals = monthly_usage_runs(spark, june.unionByName(july), inventory_df(spark, ["a.js", "b.js"]), hist, f"{scratch}/m")
    assert sorted(tuple(r) for r in totals.collect()) == [("a.js", 2), ("b.js", 1)]
    assert _document(f"{scratch}/m/totals/run=2") == {"id": "total", "assetAccessCount": {"a.js": 2, "b.js": 1}}


def test_failure_accumulation_counts_repeats_in_each_batch(spark, scratch):
    line = log_line(path="site/a.js", status="404")
    lines = lines_df(spark, [line], arrived=utc(2025, 6, 6)).unionByName(lines_df(spark, [line, line], arrived=utc(2025, 7, 6)))
    start = spark.createDataFrame([("site/a.js", 404, 5)], "asset string, failure_code int, failure_count bigint")
    final = accumulate_failure_reports(spark, lines, start, f"{scratch}/f", "site/")
    assert [tuple(r) for r in final.collect()] == [("site/a.js", 404, 7)]
    assert os.path.exists(f"{scratch}/f/report/run=2")


def test_history_rows_without_time_or_status_are_set_aside(spark):
    from edgetally.sources.history import quarantined_history

    raw = requests_df(spark, [("GET", "a", None, 200), ("GET", "a", utc(2024, 1, 1), None), (None, "a", utc(2024, 1, 1), 200)])
    assert usable_history(raw).count() == 1
    assert sorted(r.problem for r in quarantined_history(raw).collect()) == ["null_status", "null_ts"]
    assert rq.merge_history(requests_df(spark, []), usable_history(raw)).count() == 1


def test_usage_run_options_day_json_and_observation(spark, scratch):
    from datetime import date

    from pyspark.sql import Observation

    lines = [log_line(path="site/a.js"), log_line(path="site/a.js", time="06/Mar/2024:10:15:00 +0000"),
             log_line(path="site/b.js", status="404", time="06/Mar/2024:11:00:00 +0000")]
    outputs = UsageRunOutputs(f"{scratch}/opts")
    seen = Observation("run")
    ranked = run_usage_job(
        spark, lines_df(spark, lines), inventory_df(spark, ["a.js", "b.js"]), requests_df(spark, []), outputs,
        UsageSettings(only_day=date(2024, 3, 5)), export_history_json=True, observation=seen,
    )
    assert sorted(tuple(r) for r in ranked.collect()) == [("a.js", 1, 1), ("b.js", 0, 2)]
    assert not os.path.exists(outputs.failures)
    assert read_history_json(spark, outputs.history_json).count() == 3
    assert seen.get == {"merged_requests": 3, "successful": 2, "failed": 1}


def test_parsed_and_rejected_lines_written_side_by_side(spark, scratch):
    from edgetally.sinks.quarantine import read_parsed, read_rejected, write_split_lines

    annotated = rq.annotate_lines(lines_df(spark, [log_line(), log_line(status="-"), ""]))
    path = f"{scratch}/lines"
    write_split_lines(annotated, path)
    assert {"outcome=parsed", "outcome=rejected"} <= set(os.listdir(path))
    assert read_parsed(spark, path).count() == 1
    assert sorted(r.reason for r in read_rejected(spark, path).collect()) == ["bad_status", "not_get_object"]


def test_history_rows_set_aside_are_written(spark, scratch):
    from edgetally.sinks.quarantine import set_aside_history

    raw = requests_df(spark, [("GET", "a", None, 200), (None, "a", utc(2024, 1, 1), 200)])
    usable = set_aside_history(raw, f"{scratch}/aside")
    assert usable.count() == 1
    assert [r.problem for r in spark.read.parquet(f"{scratch}/aside").collect()] == ["null_ts"]


def test_full_run_from_log_files_in_folders(spark, scratch):
    from edgetally.sources.logs import read_log_store

    # Made-up log files at different depths; one request was delivered twice.
    app = log_line(path="site/app.css", time="30/Jun/2024:23:59:59 +0000")
    files = {
        "edge-1/2024/06/30.log": [app, log_line(path="site/gone.css", status="404"), "damaged line"],
        "edge-2/late": [app, log_line(path="site/app.css", status="304", time="01/Jul/2024:00:00:00 +0000")],
    }
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/store/{name}"))
        with open(f"{scratch}/store/{name}", "w") as fh:
            fh.write("\r\n".join(lines))
    outputs = UsageRunOutputs(f"{scratch}/out")
    ranked = run_usage_job(
        spark, read_log_store(spark, f"{scratch}/store"), inventory_df(spark, ["app.css", "spare.css"]),
        read_history_json(spark, f"{scratch}/no-history"), outputs,
    )
    assert read_history_table(spark, outputs.history).count() == 3
    assert [json.loads(r.value)["asset"] for r in spark.read.text(outputs.failures).collect()] == ["site/gone.css"]
    assert sorted(tuple(r) for r in ranked.collect()) == [("app.css", 2, 1), ("spare.css", 0, 2)]


def test_history_starts_from_nothing(spark, scratch):
    table = f"{scratch}/history"
    append_history(spark, requests_df(spark, []), table)
    assert read_history(spark, table).count() == 0
    os.makedirs(f"{scratch}/broken/_temporary/0")  # all that a first write leaves when it dies
    for path in (table, f"{scratch}/broken"):
        rows = requests_df(spark, [("GET", "site/a.js", utc(2024, 3, 5), 200)])
        assert append_history(spark, rows, path).count() == 1
        assert append_history(spark, rows, path).count() == 0
        assert read_history(spark, path).count() == 1


def test_missing_tables_read_as_empty(spark, scratch):
    import edgetally.queries as q

    for report in (q.log_line_scan, q.asset_inventory_scan, q.history_load, q.rejected_lines, q.usage_totals):
        assert report(spark, scratch).count() == 0


def test_a_months_logs_are_pruned_in_the_scan(spark, scratch):
    from datetime import date

    from edgetally.plans.incremental import arrived_in

    lines_df(spark, [log_line()], arrived=utc(2024, 12, 31, 23)).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    december = arrived_in(lines, date(2024, 12, 1))
    assert december.count() == 1 and arrived_in(lines, date(2025, 1, 1)).count() == 0
    assert "GreaterThanOrEqual(file_modified" in december._jdf.queryExecution().executedPlan().toString()


def test_export_read_back_equals_merged_history_on_odd_tables(spark):
    import edgetally.queries as q
    from tests.conftest import data_folder
    from tests.oracle import spark_rows

    folder = data_folder("odd")
    if not os.path.isdir(folder):
        folder = data_folder("sf0.001")
    docs = q.history_json_export(spark, folder)
    parsed = docs.select(F.from_json("doc", "requestType string, asset string, timestamp string, statusCode int").alias("d"))
    back = parsed.select(
        F.col("d.requestType").alias("request_type"), F.col("d.asset").alias("asset"),
        F.to_timestamp("d.timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSX").alias("ts"), F.col("d.statusCode").alias("status_code"),
    )
    assert spark_rows(back) == spark_rows(q.merged_history(spark, folder))
    failed = q.failed_request_export(spark, folder)
    assert failed.count() == q.failed_requests(spark, folder).count()
