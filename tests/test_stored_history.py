"""The stored history: one step per change, compaction and retention, on small made-up requests."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from edgetally.operators import requests as rq
from edgetally.operators.failures import failure_counts
from edgetally.operators.usage import success_counts
from edgetally.schemas import REQUEST_COLUMNS
from edgetally.sinks.stored_history import REQUESTS, StoredHistory
from tests.builders import requests_df, utc


def rows(df, *columns):
    cols = columns or ("request_type", "asset", F.unix_micros("ts"), "status_code")
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def requests(spark, days, paths=("site/a", "site/b")):
    made = [(None if d % 3 else "GET", p, utc(2024, 3, d, 23, 59, 59, 123000), 200 + d * 17) for d in days for p in paths]
    return requests_df(spark, made)


def files_per_day(stored):
    pieces = stored.tables.state().pieces(REQUESTS)
    found = {}
    for piece in pieces:
        names = [f for f in os.listdir(f"{stored.tables.root}/{piece}") if f.startswith("part-")]
        found[piece.rsplit("=", 1)[-1]] = found.get(piece.rsplit("=", 1)[-1], 0) + len(names)
    return found


@pytest.fixture
def stored(spark, scratch):
    """Ten days of requests, every day appended to three times."""
    history = StoredHistory(spark, f"{scratch}/history")
    for extra in ("x", "y", "z"):
        history.append(requests(spark, range(1, 11), ("site/a", f"site/{extra} ")))
    return history


def test_append_adds_each_request_once(spark, scratch):
    history = StoredHistory(spark, f"{scratch}/history")
    assert history.append(requests(spark, [1, 2])).count() == 4
    assert history.append(requests(spark, [2, 3])).count() == 2
    assert history.append(requests(spark, [1, 2, 3])).count() == 0
    assert rows(history.requests()) == rows(requests(spark, [1, 2, 3]))
    assert rows(history.requests(days=[date(2024, 3, 3)])) == rows(requests(spark, [3]))


def test_compaction_keeps_rows_in_fewer_files(spark, stored):
    before, files = rows(stored.requests(), *REQUEST_COLUMNS, "day"), files_per_day(stored)
    assert len(stored.compact()) == 10
    after = files_per_day(stored)
    assert rows(stored.requests(), *REQUEST_COLUMNS, "day") == before
    assert all(after[day] == 1 < files[day] for day in files)
    state = stored.tables.state()
    assert stored.compact() == [] and stored.tables.state() == state
    # Later appends find their requests in the compacted files; only their days are rewritten next time.
    assert stored.append(requests(spark, [4], ("site/a", "site/new"))).count() == 1
    assert stored.compact() == ["2024-03-04"]
    assert stored.requests().count() == len(before) + 1


def test_large_days_stay_in_several_files(spark, scratch):
    history = StoredHistory(spark, f"{scratch}/history")
    for part in range(3):
        many = spark.range(part * 3000, part * 3000 + 3000, numPartitions=1).select(
            F.lit("GET").alias("request_type"), F.sha2(F.col("id").cast("string"), 256).alias("asset"),
            F.lit(utc(2024, 3, 1)).alias("ts"), F.lit(200).alias("status_code"),
        )
        history.append(many)
    target = 400_000
    assert history.compact(target) == ["2024-03-01"]
    assert files_per_day(history) == {"2024-03-01": 2}
    assert history.compact(target) == [] and history.requests().distinct().count() == 9000


def test_a_stopped_change_leaves_the_last_state(spark, stored, monkeypatch):
    before = rows(stored.requests())

    def stop(state):
        raise KeyboardInterrupt

    for change in (stored.compact, lambda: stored.append(requests(spark, [20])), lambda: stored.archive_before(date(2024, 3, 5))):
        with monkeypatch.context() as patch:
            patch.setattr(stored.tables, "commit", stop)
            with pytest.raises(KeyboardInterrupt):
                change()
        assert rows(stored.requests()) == before
        assert StoredHistory(spark, stored.tables.root).archived_counts().count() == 0
    assert len(stored.compact()) == 10 and rows(stored.requests()) == before


def test_a_second_writer_fails(spark, stored):
    state = stored.tables.state()
    StoredHistory(spark, stored.tables.root).append(requests(spark, [12]))
    with pytest.raises(RuntimeError):
        stored.tables.commit(state)


def test_retention_keeps_all_counts(spark, stored):
    everything = stored.requests().select(*REQUEST_COLUMNS)
    totals, failures = rows(success_counts(everything), "*"), rows(failure_counts(rq.failed(everything)), "*")
    before = rows(stored.daily_counts(), "*")
    kept = rows(everything.filter("ts >= '2024-03-05T00:00:00Z'"))
    stored.archive_before(date(2024, 3, 5))
    state = stored.tables.state()
    assert rows(stored.requests()) == kept
    assert rows(stored.daily_counts(), "*") == before
    # The same logs read again, and the same or an earlier cut-off, change nothing.
    assert stored.append(requests(spark, range(1, 11), ("site/a", "site/late"))).count() == 6
    stored.archive_before(date(2024, 3, 5))
    stored.archive_before(date(2024, 3, 2))
    assert stored.archived_counts().agg(F.sum("request_count")).first()[0] == 16
    assert stored.keep_from(state) == date(2024, 3, 5)
    # A later cut-off adds the days between.
    stored.archive_before(date(2024, 3, 9))
    counts = stored.daily_counts().filter("asset != 'site/late'")
    assert rows(counts, "*") == before
    succeeded = counts.filter("status_code < 400").groupBy(F.regexp_replace("asset", "^site/", "")).agg(F.sum("request_count"))
    failed = counts.filter("status_code >= 400").groupBy("asset", "status_code").agg(F.sum("request_count"))
    assert rows(succeeded, "*") == totals and rows(failed, "*") == failures


def test_an_empty_history(spark, scratch):
    history = StoredHistory(spark, f"{scratch}/history")
    assert history.append(requests_df(spark, [])).count() == 0
    assert history.compact() == [] and history.requests().count() == 0
    history.archive_before(date(2024, 3, 1))
    assert history.archived_counts().count() == 0
    assert history.append(requests(spark, [1])).count() == 2
