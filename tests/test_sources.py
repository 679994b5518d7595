"""Reading real folders: log stores, asset store listings, checkouts."""

import os

from edgetally.sources.inventory import list_asset_store
from edgetally.sources.logs import read_log_store
from edgetally.sources.source_files import read_checkouts


def write(path, data, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, newline="") as fh:
        fh.write(data)


def test_log_store_reads_every_depth_and_extension_and_line_ending(spark, scratch):
    root = f"{scratch}/logs"
    # Made-up log files.
    write(f"{root}/a.log", "one\ntwo\n")
    write(f"{root}/2025/06/b", "three\r\nfour\r\n")
    write(f"{root}/2025/06/07/c.txt", "five\rsix")
    lines = read_log_store(spark, root)
    assert sorted(r.line for r in lines.collect()) == ["five", "four", "one", "six", "three", "two"]
    assert lines.columns == ["log_file", "file_modified", "line"]
    assert lines.filter("file_modified is null").count() == 0


def test_missing_stores_read_as_empty_typed_tables(spark, scratch):
    lines = read_log_store(spark, f"{scratch}/absent-logs")
    assert lines.count() == 0 and lines.columns == ["log_file", "file_modified", "line"]
    inventory = list_asset_store(spark, f"{scratch}/absent-assets")
    assert inventory.count() == 0 and inventory.columns[0] == "asset_key"
    assert read_checkouts(spark, f"{scratch}/absent-repos").count() == 0


def test_asset_listing_gives_keys_relative_to_the_root(spark, scratch):
    root = f"{scratch}/assets"
    write(f"{root}/js/app/x.js", "x")
    write(f"{root}/css/a b.css", "y")
    write(f"{root}/site/js/y.JS", "z")
    write(f"{root}/js/c+d%.js", "zz")
    keys = sorted((r.asset_key, r.size_bytes) for r in list_asset_store(spark, root).collect())
    assert keys == [("css/a b.css", 1), ("js/app/x.js", 1), ("js/c+d%.js", 2), ("site/js/y.JS", 1)]


def test_checkouts_give_repository_and_path(spark, scratch):
    root = f"{scratch}/repos"
    write(f"{root}/web/views/a.html", "line1\r\nline2\t \n")
    write(f"{root}/api/src/b.js", "x")
    write(f"{root}/api/src/c+d e%.njk", "y")
    rows = sorted(tuple(r) for r in read_checkouts(spark, root).collect())
    assert rows == [("api", "src/b.js", "x"), ("api", "src/c+d e%.njk", "y"),
                    ("web", "views/a.html", "line1\r\nline2\t \n")]
