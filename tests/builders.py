"""Small inputs built by the tests. All log lines and files here are made up."""

from __future__ import annotations

from datetime import datetime, timezone

from edgetally.schemas import INVENTORY_SCHEMA, LOG_LINE_SCHEMA, REQUEST_SCHEMA

ARRIVED = datetime(2024, 3, 6, tzinfo=timezone.utc)

# A made-up access-log line in the storage service's format.
SAMPLE_LINE = (
    'owner bucket [05/Mar/2024:10:15:00 +0000] 192.0.2.1 requester R1 REST.GET.OBJECT site/js/app.js '
    '"GET /site/js/app.js HTTP/1.1" 200 - 512 512 9 8 "-" "-" -'
)


def log_line(path="site/js/app.js", time="05/Mar/2024:10:15:00 +0000", status="200", method="GET",
             request_id="R1", client="192.0.2.1", operation="REST.GET.OBJECT"):
    """A made-up log line with the given parts."""
    client_part = f"{client} " if client else ""
    return (
        f'owner bucket [{time}] {client_part}requester {request_id} {operation} {path} '
        f'"{method} /{path} HTTP/1.1" {status} - 512 512 9 8 "-" "-" -'
    )


def lines_df(spark, lines, log_file="access-logs/a.log", arrived=ARRIVED):
    rows = [(log_file, arrived, line) for line in lines]
    return spark.createDataFrame(rows, LOG_LINE_SCHEMA)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def keys_df(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "asset string")


def inventory_df(spark, keys, size=100, modified=datetime(2024, 1, 1, tzinfo=timezone.utc)):
    return spark.createDataFrame([(k, size, modified, "etag", "STANDARD") for k in keys], INVENTORY_SCHEMA)


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)
