"""Consecutive 1-based positions over a total order, without a single-task sort.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row records
its partition and its index inside it, and a row's position is the number of
rows in earlier partitions plus its index. Only one count per partition goes
through a window, so the work stays spread however large the input is.

The sorted rows are checkpointed before the counts are taken: range bounds
come from sampling, and a recomputation must not move rows between
partitions after the offsets were fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.runtime import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    ``order`` must be a total order (break ties on a unique column) so that
    positions are reproducible. Tables of over two billion rows need the
    ``dtype`` "long".
    """
    cols = df.columns
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
    )
    ordered = checkpointed(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: a bounded table, broadcast to every task.
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select(*cols, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_index") + 1).cast(dtype).alias(name))
    )


def top_rows(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with their positions (a top-k report).

    Each task keeps only its best ``k`` rows before they are combined.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
