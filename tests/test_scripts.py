"""Script references in template sources. Every file here is made up."""

import pytest

from edgetally.operators import scripts as sc
from edgetally.plans.script_audit import audit_script_references
from edgetally.schemas import SOURCE_FILE_SCHEMA


def files(spark, contents, repo="web"):
    rows = [(repo, f"views/f{i}.html", c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, SOURCE_FILE_SCHEMA)


def names(spark, line):
    refs = sc.script_references(files(spark, [line]))
    return [r.name for r in refs.collect()]


@pytest.mark.parametrize(
    "line,expected",
    [
        ('<script src="//{{CDN}}/js/a.js"></script>', ["a.js"]),
        ('<script src="/a.js"></script><script src="/b.js">', ["a.js"]),
        ('<!--<script src="/all.js">', ["all.js"]),
        ("<SCRIPT data-src='/x/B.JS\">", ["B.JS"]),
        ('<script src="a.js">', []),
        ('<script src="/a.js?v=1">', []),
        ('<script src="/a.json">', []),
        ('<script src="/m.mjs">', []),
    ],
)
def test_script_tag_cases(spark, line, expected):
    assert names(spark, line) == expected


def test_line_is_trimmed_escaped_and_numbered(spark):
    content = "first\r\n\t <script src=\"//{{CDN_URL}}/x/app.js\" data-x='1&2'></script>\xa0\r\nlast"
    (ref,) = sc.script_references(files(spark, [content])).collect()
    assert ref.linenumber == 2
    assert ref.line == "&lt;script src=&quot;//{{CDN_URL}}/x/app.js&quot; data-x=&#039;1&amp;2&#039;&gt;&lt;/script&gt;"
    assert ref.name == "app.js"


def test_search_ignores_case_and_counts_each_term(spark):
    df = files(spark, ["{{ cdn_url }} and ${CDN_HOSTS}", "nothing here", "CDN_HOST only"])
    hits = sc.search_hits_per_term(df, ["CDN_URL", "CDN_HOST"])
    assert sorted((r.search_term, r.filepath) for r in hits.collect()) == [
        ("CDN_HOST", "views/f0.html"), ("CDN_HOST", "views/f2.html"), ("CDN_URL", "views/f0.html")]
    assert sc.matching_source_files(df, ["CDN_URL", "CDN_HOST"]).count() == 2


def test_repeated_files_are_processed_once(spark):
    df = files(spark, ['CDN_URL <script src="/a.js">'] * 1).unionByName(files(spark, ['CDN_URL <script src="/a.js">']))
    assert audit_script_references(df, ["CDN_URL"]).count() == 1


def test_no_terms_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        audit_script_references(files(spark, ["x"]), [], f"{scratch}/table.md")


def test_markdown_rows_and_file(spark, scratch):
    df = files(spark, ['CDN_URL\n<script src="/b|c.js">', 'CDN_URL <script src="/a.js">'])
    path = f"{scratch}/table.md"
    refs = audit_script_references(df, ["CDN_URL"], path)
    rows = sc.script_reference_markdown(refs).orderBy("row_number").collect()
    assert [r.row_number for r in rows] == [1, 2, 3, 4]
    assert rows[0].text == sc.MARKDOWN_HEADER
    assert rows[2].text == "| web | views/f0.html | 2 | &lt;script src=&quot;/b|c.js&quot;&gt; | b|c.js |"
    written = spark.read.text(path).collect()
    assert [r.value for r in written] == [r.text for r in rows]


def test_no_references_means_no_rows_and_no_file(spark, scratch):
    import os

    path = f"{scratch}/table.md"
    refs = audit_script_references(files(spark, ["CDN_URL but no tags"]), ["CDN_URL"], path)
    assert refs.count() == 0
    assert sc.script_reference_markdown(refs).count() == 0
    assert not os.path.exists(path)
