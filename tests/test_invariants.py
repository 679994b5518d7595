"""Laws that tie the reports together, on the sf0.01 tables."""

from pyspark.sql import functions as F

import edgetally.queries as q
from edgetally.operators import requests as rq
from edgetally.plans.inputs import JobInputs
from tests.conftest import data_folder
from tests.oracle import spark_rows

FOLDER = data_folder("sf0.01")


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_lines_split_into_parsed_and_rejected(spark):
    lines = q.log_line_scan(spark, FOLDER).count()
    assert q.parsed_requests(spark, FOLDER).count() + total(q.reject_reason_counts(spark, FOLDER), "line_count") == lines


def test_requests_split_into_successes_failures_known_unknown(spark):
    merged = q.merged_history(spark, FOLDER).count()
    successes = rq.successful(q.merged_history(spark, FOLDER)).count()
    assert successes + q.failed_requests(spark, FOLDER).count() == merged
    known = q.known_asset_requests(spark, FOLDER).count()
    assert known + total(q.unknown_asset_paths(spark, FOLDER), "request_count") == successes
    assert total(q.usage_totals(spark, FOLDER), "request_count") == known


def test_daily_and_monthly_counts_sum_to_totals(spark):
    known = q.known_asset_requests(spark, FOLDER).count()
    assert total(q.daily_usage(spark, FOLDER), "request_count") == known
    assert total(q.daily_usage_dense(spark, FOLDER), "request_count") == known
    assert total(q.monthly_usage(spark, FOLDER), "request_count") == known
    grand = q.usage_rollup(spark, FOLDER).filter("day is null and asset is null").first().request_count
    assert grand == known


def test_merging_again_changes_nothing(spark):
    inputs = JobInputs(spark, FOLDER)
    merged = inputs.merged()
    again = rq.merge_history(inputs.parsed(), merged)
    assert spark_rows(again) == spark_rows(merged)


def test_distinct_and_failed_partition_the_log_requests(spark):
    distinct = q.distinct_requests(spark, FOLDER).count()
    assert q.successful_requests(spark, FOLDER).count() + q.failed_log_requests(spark, FOLDER).count() == distinct


def test_reports_do_not_depend_on_the_session_time_zone(spark):
    names = ("daily_usage", "hourly_request_profile", "daily_failure_counts", "monthly_usage",
             "late_log_files", "daily_reject_counts", "single_day_usage_run", "stale_assets",
             "failed_request_export")
    folder = data_folder("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {n: spark_rows(getattr(q, n)(spark, folder)) for n in names}
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = {n: spark_rows(getattr(q, n)(spark, folder)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for name in names:
        assert utc[name] == other[name], name


def test_reports_over_a_stored_history_equal_reports_over_raw_logs(spark, scratch):
    from edgetally.operators import usage as us
    from edgetally.sinks.history_table import write_history_table

    raw = JobInputs(spark, data_folder("sf0.001"))
    table = f"{scratch}/history"
    write_history_table(raw.merged(), table)
    stored = JobInputs(spark, data_folder("sf0.001"), history_table=table)
    assert spark_rows(stored.merged()) == spark_rows(raw.merged())
    assert spark_rows(us.usage_totals(stored.merged(), stored.keys())) == spark_rows(us.usage_totals(raw.merged(), raw.keys()))
