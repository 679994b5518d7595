"""The request history of a long-running job: appended to, compacted and kept bounded.

Requests are stored by UTC day. Each keeps the day its log file arrived, null for
requests taken over from a saved history. An append adds only requests that the
table does not hold yet, compared null-safely on the four request columns and
only with the days it touches.

Old days can be replaced by counts per day, path and status. Their requests leave
the table in the same step in which their counts appear, and requests for these
days that arrive later are set aside, since nothing could tell whether they have
been counted.

Every request has a time and a status (see ``sources.history.usable_history``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.functions.dates import utc_day
from edgetally.runtime import checkpointed
from edgetally.schemas import REQUEST_COLUMNS, REQUEST_SCHEMA
from edgetally.sinks.history_table import by_day
from edgetally.sinks.stored_tables import TARGET_FILE_BYTES, StoredTables, TableState, partition_value

REQUESTS, DAILY_COUNTS = "requests", "daily-counts"
ARRIVED, DAY = "arrived", "day"
_SCHEMA = T.StructType(
    [*REQUEST_SCHEMA.fields, T.StructField(ARRIVED, T.DateType()), T.StructField(DAY, T.DateType())]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField(DAY, T.DateType()),
        T.StructField("asset", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("request_count", T.LongType()),
    ]
)


def count_by_day(requests: DataFrame) -> DataFrame:
    """Requests per UTC day, full path and status, over all methods."""
    return requests.groupBy(utc_day("ts").alias(DAY), "asset", "status_code").agg(
        F.count(F.lit(1)).alias("request_count")
    )


class StoredHistory:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tables = StoredTables(spark, root)

    def requests(self, state: TableState | None = None, days: list[date] | None = None) -> DataFrame:
        """The stored requests with their day; with ``days``, only those days' folders are read."""
        pieces = (state or self.tables.state()).pieces(REQUESTS)
        if days is not None:
            wanted = {d.isoformat() for d in days}
            pieces = [p for p in pieces if partition_value(p) in wanted]
        return self.tables.read(REQUESTS, _SCHEMA, pieces)

    def keep_from(self, state: TableState | None = None) -> date | None:
        """The first day whose requests are kept one by one; None for all."""
        noted = (state or self.tables.state()).notes.get("keep_from")
        return date.fromisoformat(noted) if noted else None

    def write_new(self, state: TableState, requests: DataFrame) -> tuple[TableState, DataFrame]:
        """Write the requests that the table lacks; returns the state to commit and these rows.

        ``requests`` may have the column ``arrived``. The days of the batch are
        gathered to name the folders to compare with; the calendar bounds them.
        """
        arrived = F.col(ARRIVED) if ARRIVED in requests.columns else F.lit(None).cast("date")
        batch = requests.groupBy(*REQUEST_COLUMNS).agg(F.min(arrived).alias(ARRIVED)).withColumn(DAY, utc_day("ts"))
        first = self.keep_from(state)
        batch = checkpointed(batch if first is None else batch.filter(F.col(DAY) >= F.lit(first)))
        days = [r[DAY] for r in batch.select(DAY).distinct().collect()]
        held = self.requests(state, days).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in REQUEST_COLUMNS]
        fresh = batch.alias("new").join(held, same, "left_anti")
        written = self.tables.write(by_day(fresh), REQUESTS, DAY)
        return (
            state.with_pieces(REQUESTS, state.pieces(REQUESTS) + written),
            self.tables.read(REQUESTS, _SCHEMA, written),
        )

    def append(self, requests: DataFrame) -> DataFrame:
        """Append the requests that the table lacks and return them; a rerun adds nothing."""
        state = self.tables.state()
        changed, fresh = self.write_new(state, requests)
        if changed != state:
            self.tables.commit(changed)
        return fresh

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Put days held in small files into fewer ones; returns the days rewritten."""
        return self.tables.compact(REQUESTS, _SCHEMA, DAY, target_bytes)

    def archive_before(self, keep_from: date) -> None:
        """Replace the requests before a UTC day by their daily counts.

        Repeating it, or naming an earlier day than before, changes nothing.
        """
        state = self.tables.state()
        before = self.keep_from(state)
        if before is not None and keep_from <= before:
            return
        old = [p for p in state.pieces(REQUESTS) if partition_value(p) < keep_from.isoformat()]
        if old:
            counts = count_by_day(self.tables.read(REQUESTS, _SCHEMA, old))
            written = self.tables.write(counts, DAILY_COUNTS)
            kept = [p for p in state.pieces(REQUESTS) if p not in set(old)]
            state = state.with_pieces(REQUESTS, kept).with_pieces(DAILY_COUNTS, state.pieces(DAILY_COUNTS) + written)
        self.tables.commit(state.with_notes(keep_from=keep_from.isoformat()))

    def archived_counts(self, state: TableState | None = None) -> DataFrame:
        """Requests per day, full path and status of the archived days."""
        return self.tables.read(DAILY_COUNTS, COUNT_SCHEMA, (state or self.tables.state()).pieces(DAILY_COUNTS))

    def daily_counts(self) -> DataFrame:
        """Requests per day, full path and status over archived and stored days together."""
        state = self.tables.state()
        return self.archived_counts(state).unionByName(count_by_day(self.requests(state)))
