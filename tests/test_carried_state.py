"""Totals carried between runs, the inventory report and the removal plan, on small made-up inputs."""

import os

import pytest
from pyspark.errors import PySparkException

import edgetally.operators.usage as us
from edgetally.operators.reports import read_totals_document, totals_document_lines
from edgetally.sinks.documents import write_text_document
from edgetally.sources.inventory import read_inventory_report
from tests.builders import inventory_df, requests_df, utc


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_totals_document_reads_back_and_broken_ones_fail(spark, scratch):
    counts = {'a "q"\n.js': 7, "é,}}.css": 7, ",x": 0, "b.js": 12}
    totals = spark.createDataFrame(list(counts.items()), "asset string, request_count bigint")
    write_text_document(totals_document_lines(us.ranked_usage_totals(totals)), ["position"], f"{scratch}/totals")
    assert dict(map(tuple, read_totals_document(spark, f"{scratch}/totals").collect())) == counts
    _write(f"{scratch}/one/doc", '{"id":"total","assetAccessCount":{"a":2,"b":1}}')
    assert sorted(map(tuple, read_totals_document(spark, f"{scratch}/one").collect())) == [("a", 2), ("b", 1)]
    assert read_totals_document(spark, f"{scratch}/absent").count() == 0
    # Deliberately corrupted documents.
    _write(f"{scratch}/short/doc", '{"id":"total","assetAccessCount":{\n"a":2\n')
    _write(f"{scratch}/wrong/doc", '{"id":"total","assetAccessCount":{\n"a":x\n}}')
    for name in ("short", "wrong"):
        with pytest.raises(Exception, match="totals document|MALFORMED_RECORD"):
            read_totals_document(spark, f"{scratch}/{name}").collect()


def test_inventory_report_lists_exactly_the_named_files(spark, scratch):
    _write(f"{scratch}/new-1.csv", '"_a+%2B%25.js","0","2024-01-01T00:00:00.000Z","e","STANDARD"\n')
    _write(f"{scratch}/new-2.csv", '"dir%2F%22%2C%0A%C3%A9%2F","5","2024-01-01T00:00:00.000Z","e","STANDARD"\n')
    _write(f"{scratch}/old.csv", '"gone.js","5","2023-01-01T00:00:00.000Z","e","STANDARD"\n')
    manifest = '{"fileSchema": "Key, Size, LastModifiedDate, ETag, StorageClass", "files": [%s]}'
    _write(f"{scratch}/manifest.json", manifest % '{"key": "new-1.csv"}, {"key": "new-2.csv"}')
    rows = read_inventory_report(spark, scratch).collect()
    assert sorted((r.asset_key, r.size_bytes) for r in rows) == [("_a +%.js", 0), ('dir/",\né/', 5)]
    assert read_inventory_report(spark, f"{scratch}/absent").count() == 0
    _write(f"{scratch}/broken/manifest.json", manifest % '{"key": "lost.csv"}')
    with pytest.raises(PySparkException):
        read_inventory_report(spark, f"{scratch}/broken").collect()


def test_removal_plan_matches_every_form_of_a_path(spark):
    paths = ["site/a.js", "site/a.js?v=1", "site/b%20c.js", "d+e.js", "site/%zz.js", "site/%FF.js", "site/site/f.js"]
    merged = requests_df(spark, [("GET", p, utc(2024, 1, i + 1), 200) for i, p in enumerate(paths)])
    inventory = inventory_df(spark, ["a.js", "b c.js", "d+e.js", "d e.js", "%zz.js", "�.js", "site/f.js", "x/t.js", "x/"])
    references = spark.createDataFrame([("t.js",), ("t.js",)], "name string")
    plan = {r.asset: (r.request_count, r.reference_count, r.removable) for r in
            us.asset_removal_plan(merged, inventory, references).collect()}
    assert plan == {
        "a.js": (2, 0, False), "b c.js": (1, 0, False), "d+e.js": (1, 0, False), "d e.js": (0, 0, True),
        "%zz.js": (1, 0, False), "�.js": (0, 0, True), "site/f.js": (1, 0, False), "x/t.js": (0, 2, False),
    }
