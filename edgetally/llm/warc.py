"""Web archives (WARC 1.1): write records with Spark, read them with a data source.

Writing needs only Spark's text writer, so any file system that Spark can
write works: a record is one string, and records end with the blank lines
that the format asks for. Pages with equal payloads are stored once; the
others are ``revisit`` records that point at the first.

``WarcDataSource`` (format ``warc``) plans one partition per archive file,
reads a record's headers first, and steps over the payload of records that a
filter on type or headers rules out or whose payload isn't asked for.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from edgetally.llm.text import stored
from edgetally.runtime import new_run_dir

# Payloads smaller than this are stored every time.
SMALLEST_SHARED = 100
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_END = "\r\n\r\n"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)
_HEADERS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "target_uri": b"warc-target-uri",
    "payload_digest": b"warc-payload-digest",
    "refers_to": b"warc-refers-to",
}


def _record(page_id: Column, uri: Column, payload: Column, digest: Column, refers_to: Column, day: str) -> Column:
    """A whole record, without the blank lines behind it, as one string."""
    first = refers_to.isNull()
    length = F.octet_length(payload)
    block = F.when(first, F.concat(F.lit(_HTTP), payload)).otherwise(F.lit(_HTTP))
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(first, "response").otherwise("revisit"),
        header(
            "WARC-Record-ID",
            F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.concat(F.lit("none-"), digest)), F.lit(">")),
        ),
        header("WARC-Date", F.lit(day)),
        F.when(uri.isNull(), "").otherwise(header("WARC-Target-URI", F.regexp_replace(uri, r"[\r\n]", " "))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.when(first, "").otherwise(
            F.concat(
                header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to.cast("string"), F.lit(">"))),
                header("Payload-Length", length.cast("string")),
            )
        ),
        F.lit("\r\nContent-Type: application/http;msgtype=response"),
        header("Content-Length", (F.when(first, length).otherwise(0) + len(_HTTP)).cast("string")),
        F.lit(_END),
        block,
    )


def write_warc(pages: DataFrame, path: str, day: str = "2024-01-01T00:00:00Z", compression: str = "none") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id is a response and the others revisit it. A null payload
    is empty. Rows that repeat a page are stored again as responses, and so are
    pages without an id, which are read back without one.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256)
    )
    # Only digests that occur again are kept, so this table is small unless most pages are copies.
    shared = stored(
        hashed.filter(F.octet_length("html") >= SMALLEST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter("first_id < last_id")
        .select("digest", "first_id"),
        "warc-shared-payloads",
    )
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    record = _record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), refers_to, day)
    hashed.join(shared, "digest", "left").select(
        record.alias("value")
    ).write.option("lineSep", _END).option("compression", compression).text(path)


# Names by which Hadoop's file systems go, where pyarrow has others.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def open_file_system(path: str) -> tuple:
    """The pyarrow file system that holds a folder, and the folder's path there."""
    from pyarrow.fs import FileSystem

    scheme, colon, rest = path.partition(":")
    try:
        return FileSystem.from_uri(_SCHEMES.get(scheme, scheme) + colon + rest)
    except (pa.ArrowInvalid, NotImplementedError) as error:
        raise ValueError(f"archives can't be read back from {path}: {error}") from error


@dataclass
class _ArchiveFile(InputPartition):
    path: str


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``.

    Options: ``payload`` is ``full`` (default), ``checked`` (length and digest
    are computed from the payload, which is not returned) or ``none``
    (payloads are stepped over; length and digest come from the headers).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "full"))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: str):
        if payload not in ("full", "checked", "none"):
            raise ValueError(f"payload must be full, checked or none, not {payload}")
        self.path, self.payload = path, payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality filters on header columns; hand back the rest."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in ("record_type", "target_uri"):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow.fs import FileSelector

        system, root = open_file_system(self.path)
        files = system.get_file_info(FileSelector(root, recursive=True))
        names = sorted(f.path for f in files if f.is_file and not f.base_name.startswith(("_", ".")) and f.size)
        return [_ArchiveFile(name) for name in names]

    def read(self, partition: _ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark plans one task for a folder without archives.
            return
        system, _ = open_file_system(self.path)
        with system.open_input_file(partition.path) as raw:
            packed = raw.read(2) == b"\x1f\x8b"
            raw.seek(0)
            stream = gzip.GzipFile(fileobj=raw) if packed else io.BufferedReader(raw, 1 << 20)
            rows, size = [], 0
            for row in read_records(stream, self.payload, self.wanted):
                rows.append(row)
                size += len(row[-1] or b"")
                if len(rows) == 4096 or size > 16 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _headers(stream) -> dict[bytes, bytes] | None:
    """The next header block, lower-case names to values; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    found, last = {}, b""
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        if line[:1] in b" \t" and last:
            found[last] += b" " + line.strip()
            continue
        name, _, value = line.partition(b":")
        last = name.strip().lower()
        found[last] = value.strip()
    return found


def read_records(stream, payload: str = "full", wanted: dict[str, set] | None = None) -> Iterator[tuple]:
    """Records of one archive as rows of ``RECORD_SCHEMA``.

    Ids lose their brackets and digests their algorithm. The payload of an
    HTTP response starts behind the HTTP headers.
    """
    while (headers := _headers(stream)) is not None:
        left = int(headers[b"content-length"])
        row = {c: headers[h].decode("utf-8", "replace") if h in headers else None for c, h in _HEADERS.items()}
        if any(row[c] not in values for c, values in (wanted or {}).items()):
            stream.seek(left, io.SEEK_CUR)
            continue
        full = int(headers.get(b"payload-length", -1))
        digest = (row["payload_digest"] or "").partition(":")[2] or None
        body = None
        if headers.get(b"content-type", b"").startswith(b"application/http"):
            while left:
                line = stream.readline(left)
                left -= len(line)
                if line in (b"\r\n", b"\n", b""):
                    break
        if payload == "none" or row["record_type"] == "revisit":
            stream.seek(left, io.SEEK_CUR)
            size = full if full >= 0 else left
        else:
            body = stream.read(left)
            size, digest = len(body), hashlib.sha256(body).hexdigest()
        strip = lambda x: x and x.strip("<>")
        yield (
            strip(row["record_id"]),
            row["record_type"],
            row["target_uri"],
            digest,
            size,
            strip(row["refers_to"]),
            body if payload == "full" else None,
        )


def read_warc(spark: SparkSession, path: str, payload: str = "full") -> DataFrame:
    """The records of every archive below ``path``.

    Turns on filter pushdown to Python data sources for the session, which the
    reader needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", payload).load(path)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives and describe what reading them back gives.

    Per page: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    path = new_run_dir(pages.sparkSession, "warc")
    open_file_system(path)  # Fails before anything is written.
    write_warc(pages, path)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_warc(pages.sparkSession, path, payload="checked").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
