"""JSON documents read by people and by the next run.

A request is written as ``{"requestType", "asset", "timestamp", "statusCode"}``
with the time as a UTC instant with milliseconds and nulls written as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.runtime import checkpointed, ship_by_value

ship_by_value(__name__)

# Time format of the documents: ISO instant with milliseconds, UTC.
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Characters after which a JSON array is closed and the next one begun.
ARRAY_CHARS = 32 << 20

_JSON_OPTIONS = {"timestampFormat": DOCUMENT_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"}


def request_json(requests: DataFrame) -> Column:
    """The JSON text of each request row."""
    return F.to_json(
        F.struct(
            F.col("request_type").alias("requestType"),
            F.col("asset"),
            F.col("ts").alias("timestamp"),
            F.col("status_code").alias("statusCode"),
        ),
        _JSON_OPTIONS,
    )


def request_documents(requests: DataFrame) -> DataFrame:
    """One JSON object per request, in column ``doc``."""
    return requests.select(request_json(requests).alias("doc"))


def _array(docs: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"value": ["[\n" + ",\n".join(docs) + "\n]"]})


def write_json_arrays(docs: DataFrame, path: str, array_chars: int = ARRAY_CHARS) -> None:
    """Write ``doc`` objects so that every output file is one JSON array.

    A file can't be read in parts, and its reader holds all its objects. So a
    partition gives a new array, in a file of its own, each time one has
    reached ``array_chars``. Empty partitions write nothing.
    """

    def as_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str] = []
        size = 0
        for pdf in batches:
            for doc in pdf["doc"]:
                held.append(doc)
                size += len(doc)
                if size >= array_chars:
                    yield _array(held)
                    held, size = [], 0
        if held:
            yield _array(held)

    arrays = docs.select("doc").mapInPandas(as_arrays, "value string")
    arrays.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)


def write_json_lines(docs: DataFrame, path: str) -> bool:
    """Write one JSON object per line; skip the write when there are none.

    The objects are checkpointed first, so their source is read once.
    """
    docs = checkpointed(docs)
    if docs.isEmpty():
        return False
    docs.select(F.col("doc").alias("value")).write.mode("errorifexists").text(path)
    return True


def write_text_document(rows: DataFrame, order: list[Column], path: str) -> bool:
    """Write text rows in order, lines joined by LF; skip when there are none.

    The rows are range-partitioned by ``order``, so the part files read in
    name order give the whole document.
    """
    if rows.isEmpty():
        return False
    rows.orderBy(*order).select(F.col("text").alias("value")).write.mode("errorifexists").text(path)
    return True
