"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.runtime import new_run_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def ascii_lower_bytes(text: str | None) -> bytes:
    """The text in UTF-8 with only A-Z lower-cased; null counts as empty."""
    return utf8(text).lower()


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written table survives lost executors, is computed once however often
    it is read, and gives the optimiser its true size.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> None:
    """Let Spark send about 4 MB of rows at a time to Python workers in this session.

    Its default is 64 MB, which both sides hold several times over. A session
    that asks for less keeps its setting.
    """
    current = spark.conf.get(_BATCH_BYTES).removesuffix("b")
    if current.isdigit() and int(current) > most_bytes:
        spark.conf.set(_BATCH_BYTES, str(most_bytes))


def slices(batch: pa.RecordBatch, text: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most_bytes`` of text, so that long texts come few at a time."""
    lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    parts = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // most_bytes
    starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


def columns(batches: Iterator, *names: str) -> Iterator[tuple[list, ...]]:
    """The named columns of each Arrow batch as Python lists."""
    for batch in batches:
        yield tuple(batch.column(batch.schema.get_field_index(name)).to_pylist() for name in names)


def kept_in_worker(key: tuple, make: Callable[[], object]) -> object:
    """The object made for ``key`` by an earlier task of this Python worker, or a new one.

    Spark reuses workers, so large caches survive from task to task. Task
    functions are sent by value, which is why the objects hang on a module.
    """
    holder = sys.modules.setdefault("_edgetally_worker_objects", types.ModuleType("_edgetally_worker_objects"))
    objects = holder.__dict__.setdefault("objects", {})
    if key not in objects:
        objects[key] = make()
    return objects[key]
