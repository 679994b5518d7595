"""Column helpers on values built here."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from edgetally.functions.dates import utc_day, utc_hour, utc_month_start
from edgetally.functions.text import escape_html, file_type, last_segment, strip_prefix_once, trim_space


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_trim_removes_unicode_spaces_but_keeps_inner_text(spark):
    text = "\ufeff\xa0\t\x0b\x0c\r\u2028 <b> x </b> \u3000\u2029\n"
    assert one(spark, trim_space, text) == "<b> x </b>"
    assert one(spark, trim_space, "\u200bzero width stays\u200b") == "\u200bzero width stays\u200b"


def test_escape_ampersand_first(spark):
    assert one(spark, escape_html, "&lt; <a href='x'>\"&\"</a>") == (
        "&amp;lt; &lt;a href=&#039;x&#039;&gt;&quot;&amp;&quot;&lt;/a&gt;"
    )


def test_file_type_and_last_segment(spark):
    cases = {"js/x.JS": "js", "a.js.map": "map", "folder/": "", "noext": "", "dir.v2/name": "", "images/a b.PNG": "png"}
    for key, expected in cases.items():
        assert one(spark, file_type, key) == expected, key
    assert one(spark, last_segment, "a/b/c.js") == "c.js"
    assert one(spark, last_segment, "folder/") == ""


def test_strip_prefix_once(spark):
    def strip(c):
        return strip_prefix_once(c, "site/")

    assert one(spark, strip, "site/site/a.js") == "site/a.js"
    assert one(spark, strip, "mirror/site/a.js") == "mirror/site/a.js"
    assert one(spark, strip, "site/") == ""
    assert one(spark, lambda c: strip_prefix_once(c, ""), "site/a.js") == "site/a.js"


def test_utc_buckets_before_and_after_epoch(spark):
    rows = [(datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),), (datetime(2024, 2, 29, 0, 0, 1, tzinfo=timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp").select(
        F.date_format(utc_day("ts"), "yyyy-MM-dd").alias("d"), utc_hour("ts").alias("h"),
        F.date_format(utc_month_start("ts"), "yyyy-MM-dd").alias("m"),
    )
    assert [tuple(r) for r in df.collect()] == [("1969-12-31", 23, "1969-12-01"), ("2024-02-29", 0, "2024-02-01")]
