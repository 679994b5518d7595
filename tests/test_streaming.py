"""Streaming ingest: restart, redelivered and late files, replayed batches."""

import os

from pyspark.sql import functions as F

from edgetally.schemas import LOG_LINE_SCHEMA
from edgetally.sources.logs import stream_log_store
from edgetally.streaming.ingest import LogIngest
from tests.builders import keys_df, lines_df, log_line, requests_df, utc


def write_log(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_text_stream_restart_duplicate_and_late_files(spark, scratch):
    store, root = f"{scratch}/logs", f"{scratch}/state"
    ingest = LogIngest(spark, root, keys=keys_df(spark, ["a.js", "b.js"]))
    ingest.seed(requests_df(spark, [("GET", "site/b.js", utc(2024, 3, 1), 200)]))
    # Made-up log files: one nested, one redelivered under a new name, one late.
    write_log(f"{store}/2024/03", "one.log", [log_line(path="site/a.js"), log_line(path="site/a.js", status="-")])
    ingest.start(stream_log_store(spark, store)).awaitTermination()
    write_log(store, "again.txt", [log_line(path="site/a.js")])
    write_log(store, "late", [log_line(path="site/b.js", time="01/Jan/2024:00:00:00 +0000")])
    ingest.start(stream_log_store(spark, store)).awaitTermination()
    assert ingest.history().count() == 3
    assert rows(ingest.usage_totals()) == [("a.js", 1), ("b.js", 2)]
    assert rows(ingest.reject_counts()) == [("bad_status", 1)]
    days = rows(ingest.daily_usage().select(F.date_format("day", "MM-dd"), "asset", "request_count"))
    assert days == [("01-01", "b.js", 1), ("03-01", "b.js", 1), ("03-05", "a.js", 1)]


def test_replayed_batch_changes_nothing(spark, scratch):
    ingest = LogIngest(spark, f"{scratch}/state", keys=keys_df(spark, ["a.js"]))
    batch = lines_df(spark, [log_line(path="site/a.js"), log_line(path="site/zz.js")])
    ingest.process_batch(batch, 0)
    ingest.process_batch(batch, 0)
    ingest.process_batch(batch, 1)
    assert ingest.history().count() == 2
    assert rows(ingest.usage_totals()) == [("a.js", 1)]
    assert rows(ingest.unknown_paths()) == [("zz.js", 1)]


def test_failures_only_stream(spark, scratch):
    ingest = LogIngest(spark, f"{scratch}/state", failures_only=True)
    ingest.process_batch(lines_df(spark, [log_line(status="404"), log_line(status="200")]), 0)
    ingest.process_batch(lines_df(spark, [log_line(status="404")]), 1)
    assert rows(ingest.failed_requests().select("status_code")) == [(404,)]


def test_parquet_line_stream_matches_schema(spark, scratch):
    src = f"{scratch}/src"
    lines_df(spark, [log_line()]).write.parquet(src)
    stream = spark.readStream.schema(LOG_LINE_SCHEMA).parquet(src)
    ingest = LogIngest(spark, f"{scratch}/state")
    ingest.start(stream).awaitTermination()
    assert ingest.history().count() == 1


def test_windowed_usage_drops_requests_after_their_window_closed(spark, scratch):
    from edgetally.streaming.windows import start_windowed_daily_usage

    src, out, ckpt = f"{scratch}/src", f"{scratch}/windows", f"{scratch}/ckpt"
    keys = keys_df(spark, ["a.js"])
    first = [log_line(path="site/a.js", time="01/Mar/2024:10:00:00 +0000"),
             log_line(path="site/a.js", time="01/Mar/2024:11:00:00 +0000"),
             log_line(path="site/a.js", time="05/Mar/2024:10:00:00 +0000")]
    lines_df(spark, first).write.parquet(f"{src}/1")
    stream = spark.readStream.schema(LOG_LINE_SCHEMA).option("recursiveFileLookup", True).parquet(src)
    start_windowed_daily_usage(stream, keys, out, ckpt, lateness="2 days").awaitTermination()
    # A request for the closed first day arrives late; the open day gets another.
    late = [log_line(path="site/a.js", time="01/Mar/2024:12:00:00 +0000"),
            log_line(path="site/a.js", time="05/Mar/2024:11:00:00 +0000")]
    lines_df(spark, late).write.parquet(f"{src}/2")
    stream = spark.readStream.schema(LOG_LINE_SCHEMA).option("recursiveFileLookup", True).parquet(src)
    start_windowed_daily_usage(stream, keys, out, ckpt, lateness="2 days").awaitTermination()
    got = rows(spark.read.parquet(out).select(F.date_format("day", "MM-dd"), "asset", "request_count"))
    assert got == [("03-01", "a.js", 2)]


def test_reports_read_a_bounded_number_of_pieces(spark, scratch):
    ingest = LogIngest(spark, f"{scratch}/state", keys=None, most_changes=3)
    for batch in range(12):
        arrived = utc(2024, 3, 6 + batch // 2)
        lines = [log_line(path="site/a.js", time=f"05/Mar/2024:10:00:{s:02d} +0000") for s in (0, batch)]
        ingest.process_batch(lines_df(spark, [*lines, "not a request"], arrived=arrived), batch)
        assert all(len(ingest.tables.state().pieces(t)) <= 4 for t in ("usage-changes", "reject-counts"))
    ingest.keys = keys_df(spark, ["a.js", "b.js"])
    assert rows(ingest.reject_counts()) == [("not_get_object", 12)]
    assert rows(ingest.usage_totals()) == [("a.js", 12), ("b.js", 0)]
    assert rows(ingest.usage_totals(as_of=utc(2024, 3, 7).date())) == [("a.js", 4), ("b.js", 0)]
    found = ingest.usage_by_arrival().select(F.dayofmonth("arrival_day"), "added", "request_count")
    assert rows(found) == [(6 + day, 2, 2 * day + 2) for day in range(6)]


def test_arrival_days_do_not_depend_on_batches(spark, scratch):
    keys, seeded = keys_df(spark, ["a.js"]), requests_df(spark, [("GET", "site/a.js", utc(2024, 3, 1), 200)])
    early = lines_df(spark, [log_line(path="site/a.js")], log_file="1", arrived=utc(2024, 3, 6))
    late = lines_df(spark, [log_line(path="site/a.js"), log_line(path="site/a.js", time="01/Mar/2024:00:00:00 +0000"),
                            log_line(path="site/a.js", time="02/Mar/2024:00:00:00 +0000")], log_file="2", arrived=utc(2024, 3, 8))
    found = []
    for n, batches in enumerate(([early, late], [early.unionByName(late)])):
        ingest = LogIngest(spark, f"{scratch}/{n}", keys=keys)
        ingest.seed(seeded)
        for batch, lines in enumerate(batches):
            ingest.process_batch(lines, batch)
        found.append(rows(ingest.usage_by_arrival().select(F.dayofmonth("arrival_day"), "added", "request_count")))
    assert found == [[(6, 1, 2), (8, 1, 3)]] * 2
