"""Log-line parsing: one kept line and every reject reason, in check order."""

from pyspark.sql import functions as F

from edgetally.operators import requests as rq
from tests.builders import SAMPLE_LINE, lines_df, log_line


def annotate(spark, lines, scope="site/"):
    rows = rq.annotate_lines(lines_df(spark, lines), scope).select(
        "request_type", "asset", F.unix_seconds("ts").alias("t"), "status_code", "reason"
    ).collect()
    return [tuple(r) for r in rows]


def reason_of(spark, line, scope="site/"):
    return annotate(spark, [line], scope)[0][-1]


def test_sample_line_parses(spark):
    assert annotate(spark, [SAMPLE_LINE]) == [("GET", "site/js/app.js", 1709633700, 200, None)]


def test_line_without_client_address_gives_same_row(spark):
    assert annotate(spark, [log_line(client="")]) == annotate(spark, [SAMPLE_LINE])


def test_offset_is_applied_and_day_is_utc(spark):
    line = log_line(time="1/Jun/2024:00:30:00 +0100")
    (row,) = annotate(spark, [line])
    assert row[2] == 1717198200  # 2024-05-31 23:30:00 UTC


def test_month_in_any_case(spark):
    assert annotate(spark, [log_line(time="05/MAR/2024:10:15:00 +0000")])[0][2] == 1709633700


def test_query_string_is_kept(spark):
    (row,) = annotate(spark, [log_line(path="site/js/app.js?v=2")])
    assert row[1] == "site/js/app.js?v=2"


def test_trailing_spaces_in_request_are_ignored(spark):
    # Three tokens once trailing spaces are dropped, but the status marker
    # needs its quote right after the protocol.
    padded = SAMPLE_LINE.replace('"GET /site/js/app.js HTTP/1.1"', '"GET /site/js/app.js HTTP/1.1   "')
    assert reason_of(spark, padded) == "bad_status"
    # Made-up line whose status marker appears later in the line.
    spaced = 'o b [05/Mar/2024:10:15:00 +0000] r REST.GET.OBJECT k "GET /site/a.js x   " HTTP/1.1" 200'
    assert annotate(spark, [spaced]) == [("GET", "site/a.js", 1709633700, 200, None)]


def test_each_reason(spark):
    cases = {
        "not_get_object": log_line(operation="REST.HEAD.OBJECT"),
        "no_request": SAMPLE_LINE.replace('"', ""),
        "bad_request": SAMPLE_LINE.replace('"GET /site', '"/site'),
        "no_ts_open": SAMPLE_LINE.replace("[", ""),
        "no_ts_close": SAMPLE_LINE.replace("]", ""),
        "ts_reversed": SAMPLE_LINE.replace("[", "#").replace("]", "[").replace("#", "]"),
        "bad_timestamp": log_line(time="bad-date"),
        "out_of_scope": log_line(path="other/js/app.js"),
        "bad_status": log_line(status="-"),
    }
    for reason, line in cases.items():
        assert reason_of(spark, line) == reason, reason


def test_odd_lines(spark):
    # Made-up damaged lines.
    assert reason_of(spark, "") == "not_get_object"
    assert reason_of(spark, SAMPLE_LINE.replace("/site/js/app.js HTTP", " HTTP")) == "bad_request"
    assert reason_of(spark, log_line(path="")) == "out_of_scope"
    assert reason_of(spark, log_line(time="31/Feb/2024:10:15:00 +0000")) == "bad_timestamp"
    assert reason_of(spark, log_line(time="05/Mar/2024:24:00:00 +0000")) == "bad_timestamp"
    assert reason_of(spark, SAMPLE_LINE.replace("HTTP/1.1", "HTTP/2.0")) == "bad_status"
    assert reason_of(spark, SAMPLE_LINE.replace("HTTP/1.1", "HTTP/1.0")) == "bad_status"
    assert reason_of(spark, log_line(status="+20")) == "bad_status"
    assert reason_of(spark, log_line(path="mirror/site/a.js")) is None
    assert reason_of(spark, SAMPLE_LINE, scope="") is None


def test_percent_and_underscore_scope_are_literal(spark):
    assert reason_of(spark, log_line(path="site/x.js"), scope="s_te/") == "out_of_scope"
    assert reason_of(spark, log_line(path="s_te/x.js"), scope="s_te/") is None


def test_trailing_carriage_return_removed_once(spark):
    from edgetally.sources.logs import log_lines_from_table

    df = lines_df(spark, [SAMPLE_LINE + "\r", "a\r\r", "\r"])
    assert [r.line for r in log_lines_from_table(df).collect()] == [SAMPLE_LINE, "a\r", ""]


def test_kept_plus_rejected_is_every_line(spark):
    lines = [SAMPLE_LINE, SAMPLE_LINE, log_line(status="-"), "", log_line(operation="REST.PUT.OBJECT")]
    annotated = rq.annotate_lines(lines_df(spark, lines))
    assert rq.parsed_requests(annotated).count() == 2
    assert rq.rejected_lines(annotated).count() == 3
