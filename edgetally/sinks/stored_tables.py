"""Parquet tables under one folder that change together, in one step.

Every write goes to a new folder. A state lists the folders ("pieces") that make
up each table; it is one small file with the next number, which appears whole or
not at all. Readers take the newest state, so they never see pieces from before
and after a change side by side, and a job that stops before its state is written
has changed nothing.

Nothing is ever rewritten in place or removed. Pieces that the newest state no
longer lists may be expired by the storage's own rules once no reader uses them.
One job writes at a time; a second one fails instead of undoing the first's work.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.sources.missing import read_or_empty

# Size of the files that compaction writes.
TARGET_FILE_BYTES = 256 << 20
_TEXT = T.StructType([T.StructField("value", T.StringType())])
# Marks pieces written by a compaction, which are not compacted again on their own.
_COMPACTED = "compacted-"


@dataclass(frozen=True)
class TableState:
    """The pieces of each table, and the notes kept beside them."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def pieces(self, table: str) -> list[str]:
        return self.tables.get(table, [])

    def with_pieces(self, table: str, pieces: list[str]) -> TableState:
        return replace(self, tables={**self.tables, table: pieces})

    def with_notes(self, **notes: Any) -> TableState:
        return replace(self, notes={**self.notes, **notes})


def partition_value(piece: str) -> str:
    """The value of the partition that a piece holds, as its folder names it."""
    return piece.rsplit("=", 1)[-1]


class StoredTables:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._known = 0

    # States ----------------------------------------------------------------------

    def _state_lines(self, number: int) -> DataFrame:
        path = f"{self.root}/states/{number}"
        return read_or_empty(self.spark, _TEXT, lambda: self.spark.read.text(path))

    def _exists(self, number: int) -> bool:
        return bool(self._state_lines(number).inputFiles())

    def state(self) -> TableState:
        """The newest state. States are numbered without gaps, so few are looked for."""
        number, step = self._known, 1
        while self._exists(number + step):
            number, step = number + step, step * 2
        while step > 1:
            step //= 2
            if self._exists(number + step):
                number += step
        self._known = number
        return TableState(number, **json.loads(self._state_lines(number).first().value)) if number else TableState()

    def commit(self, state: TableState) -> None:
        """Make a state derived from the newest one the newest."""
        number = state.number + 1
        if self._exists(number):
            raise RuntimeError(f"another job has changed the tables in {self.root}")
        text = json.dumps({"tables": state.tables, "notes": state.notes})
        line = self.spark.createDataFrame([(text,)], _TEXT).coalesce(1)
        # A write that was cut short leaves a folder without a file.
        line.write.mode("append").text(f"{self.root}/states/{number}")
        self._known = number

    # Pieces ----------------------------------------------------------------------

    def read(self, table: str, schema: T.StructType, pieces: list[str]) -> DataFrame:
        """The rows of some pieces of a table."""
        if not pieces:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        return reader.parquet(*(f"{self.root}/{piece}" for piece in pieces)).select(*schema.names)

    def write(self, df: DataFrame, table: str, by: str | None = None, prefix: str = "") -> list[str]:
        """Write new pieces, one for each value of ``by``; no reader sees them before a commit."""
        folder = f"{table}/write={prefix}{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if by is None:
            df.write.parquet(path)
            return [folder]
        df.write.partitionBy(by).parquet(path)
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        return sorted({f"{folder}/{name.rsplit('/', 2)[-2]}" for name in files})

    # Compaction --------------------------------------------------------------------

    def _sizes(self, table: str, pieces: list[str]) -> dict[str, tuple[int, int]]:
        """Files and bytes of each piece, from a listing that reads no contents."""
        files = self.spark.read.format("binaryFile").load([f"{self.root}/{piece}" for piece in pieces])
        piece = F.regexp_extract("path", rf"/({re.escape(table)}/write=[^/]+/[^/]+)/[^/]+$", 1).alias("piece")
        rows = files.groupBy(piece).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).collect()
        return {r.piece: (r.files, r.bytes) for r in rows}

    def compact(
        self, table: str, schema: T.StructType, by: str, target_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Put partitions held in small files into fewer ones; returns the partitions rewritten.

        Only pieces of small files are rewritten, so a new small piece beside
        large files costs no more than itself. A large partition is spread over
        as many tasks as it gets files. Without new pieces nothing is rewritten.
        """
        state = self.state()
        pieces = state.pieces(table)
        sizes = self._sizes(table, pieces) if pieces else {}
        small: dict[str, list[str]] = {}
        for piece, (files, size) in sizes.items():
            if size / files < target_bytes / 2:
                small.setdefault(partition_value(piece), []).append(piece)
        files_after = {}
        for value, held in small.items():
            wanted = math.ceil(sum(sizes[p][1] for p in held) / target_bytes)
            is_new = any(f"write={_COMPACTED}" not in p for p in held)
            if is_new and sum(sizes[p][0] for p in held) > wanted:
                files_after[value] = max(wanted, 1)
        if not files_after:
            return []
        replaced = [p for value in files_after for p in small[value]]
        rows = self.read(table, schema, replaced)
        # The partitions' values as their folders name them; there are few, one a day.
        wanted = F.create_map(*(F.lit(x) for pair in files_after.items() for x in pair))
        part = F.pmod(F.xxhash64(*schema.names), F.coalesce(wanted[F.col(by).cast("string")], F.lit(1)))
        spread = rows.repartition(sum(files_after.values()), F.col(by), part)
        written = self.write(spread, table, by, _COMPACTED)
        kept = [p for p in pieces if p not in set(replaced)]
        self.commit(state.with_pieces(table, kept + written))
        return sorted(files_after)
