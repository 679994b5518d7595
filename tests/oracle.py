"""Compare a Spark report with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "access_log_lines",
    "asset_inventory",
    "request_history",
    "failure_report_prior",
    "usage_report_prior",
    "source_files",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in row) for row in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = [
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)
    ]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> str:
    """Empty when the two results are equal as multisets of rows; else a summary."""
    names, expected = duck_rows(con, sql)
    if [c for c in df.columns] != names:
        return f"columns {df.columns} != {names}"
    got = spark_rows(df)
    if got == expected:
        return ""
    extra = list((got - expected).items())[:3]
    missing = list((expected - got).items())[:3]
    return f"rows {sum(got.values())} vs {sum(expected.values())}; extra {extra}; missing {missing}"
