"""Keep the request history and usage reports current as log files arrive.

The stream reads new log files (``log_file``, ``file_modified``, ``line``) and
hands each micro-batch to :class:`LogIngest`, which

1. sets aside the batch's rejected lines and counts them per reason;
2. appends to the history the batch's distinct requests that it does not hold
   yet, with no lateness bound: a file arriving days late still adds its
   requests, a redelivered file adds nothing;
3. counts the successes among the new requests per arrival day, request day and
   served path;
4. with an inventory, writes the totals report anew.

All outputs of a batch become visible in one step (see ``sinks.stored_tables``),
and the step notes the batch. Structured Streaming replays the last batch after a
failure; if it had been committed, the replay finds its requests in the history
and its lines counted, and changes nothing.

Counts are small changes per batch. Once enough of them have gathered they are
summed into one snapshot, so a report reads one snapshot and a bounded number of
changes however many batches there were, and no log file again. The history and
the rejected lines are compacted from time to time, day by day.

Reports match the counts with the inventory when they are read. State size is the
history itself, kept as Parquet, never executor memory.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from edgetally.config import DEFAULT_LOG_SCOPE
from edgetally.functions.dates import utc_day
from edgetally.operators import requests as rq
from edgetally.operators import usage as us
from edgetally.operators.reports import totals_document_lines
from edgetally.schemas import REQUEST_COLUMNS
from edgetally.sinks.documents import write_text_document
from edgetally.sinks.stored_history import ARRIVED, DAY, StoredHistory
from edgetally.sinks.stored_tables import TableState

REJECTED, REJECT_COUNTS, USAGE = "rejected-lines", "reject-counts", "usage-changes"
# Pieces of summed changes that gather before they become one snapshot, and
# batches between compactions.
MOST_CHANGES, COMPACT_EVERY = 10, 50

_REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField(ARRIVED, T.DateType()),
    ]
)
_COUNT = "request_count"
_SUMMED = {
    REJECT_COUNTS: T.StructType([T.StructField("reason", T.StringType()), T.StructField("line_count", T.LongType())]),
    USAGE: T.StructType(
        [
            T.StructField(ARRIVED, T.DateType()),
            T.StructField(DAY, T.DateType()),
            T.StructField("asset", T.StringType()),
            T.StructField(_COUNT, T.LongType()),
        ]
    ),
}


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """The last column of ``rows`` added up per key."""
    value = rows.columns[-1]
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


class LogIngest:
    """The per-batch work of the streaming history ingest, and the reports on its state.

    ``keys`` (the inventory keys, a static table) enables the reports on known
    and unknown assets. ``failures_only`` keeps only failed requests, for a
    stream that appends failed requests to their own output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: DataFrame | None = None,
        log_scope: str = DEFAULT_LOG_SCOPE,
        failures_only: bool = False,
        most_changes: int = MOST_CHANGES,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.log_scope = log_scope
        self.failures_only = failures_only
        self.most_changes = most_changes
        self.stored = StoredHistory(spark, root)
        self.tables = self.stored.tables

    # Reports -------------------------------------------------------------------

    def history(self) -> DataFrame:
        """Every request added so far, each once."""
        return self.stored.requests().select(*REQUEST_COLUMNS)

    def failed_requests(self) -> DataFrame:
        return rq.failed(self.history())

    def _changes(self, table: str, state: TableState | None = None) -> DataFrame:
        """The last snapshot of a summed table and the changes after it."""
        return self.tables.read(table, _SUMMED[table], (state or self.tables.state()).pieces(table))

    def _usage(self, as_of: date | None = None) -> DataFrame:
        """Successes counted from files that had arrived by the end of a UTC day."""
        usage = self._changes(USAGE)
        return usage if as_of is None else usage.filter(F.col(ARRIVED).isNull() | (F.col(ARRIVED) <= F.lit(as_of)))

    def daily_usage(self, as_of: date | None = None) -> DataFrame:
        """Known successes per UTC day and asset."""
        return us.of_listed_assets(_summed(self._usage(as_of), DAY, "asset"), self.keys).select(DAY, "asset", _COUNT)

    def unknown_paths(self, as_of: date | None = None) -> DataFrame:
        """Successes per served path missing from the inventory."""
        counts = _summed(self._usage(as_of), "asset")
        return counts.join(self.keys.select("asset"), "asset", "left_anti").withColumnRenamed("asset", "served_path")

    def reject_counts(self) -> DataFrame:
        """Rejected lines per reason over every delivery."""
        return _summed(self._changes(REJECT_COUNTS), "reason")

    def usage_totals(self, as_of: date | None = None) -> DataFrame:
        """Successes per inventory key, zeros included, now or as of an earlier arrival day."""
        counts = _summed(self._usage(as_of), "asset")
        count = F.coalesce(F.col(_COUNT), F.lit(0)).cast("bigint").alias(_COUNT)
        return self.keys.select("asset").join(counts, "asset", "left").select("asset", count)

    def usage_by_arrival(self) -> DataFrame:
        """Per arrival day and known asset with new successes: these, and all until that day's end.

        A request belongs to the day on which the first file that holds it
        arrived. Requests of the saved history count in the totals only.
        """
        added = us.of_listed_assets(_summed(self._changes(USAGE), ARRIVED, "asset"), self.keys)
        until = Window.partitionBy("asset").orderBy(F.col(ARRIVED).asc_nulls_first())
        return (
            added.withColumn("total", F.sum(_COUNT).over(until).cast("bigint"))
            .filter(F.col(ARRIVED).isNotNull())
            .select(
                F.col(ARRIVED).alias("arrival_day"), "asset", F.col(_COUNT).alias("added"), F.col("total").alias(_COUNT)
            )
        )

    # Batches -------------------------------------------------------------------

    def _with_change(self, state: TableState, table: str, change: DataFrame) -> TableState:
        """Add a batch's change, summing the earlier ones into a snapshot when there are many."""
        pieces = state.pieces(table)
        if len(pieces) >= self.most_changes:
            schema = _SUMMED[table]
            pieces = self.tables.write(_summed(self._changes(table, state), *schema.names[:-1]), table)
        return state.with_pieces(table, pieces + self.tables.write(change, table))

    def _add(self, state: TableState, requests: DataFrame) -> TableState:
        """Add the new ones of these requests to the history and the usage counts."""
        if self.failures_only:
            requests = rq.failed(requests)
        changed, fresh = self.stored.write_new(state, requests)
        if changed == state or self.failures_only:
            return changed
        served = us.served_successes(fresh, self.log_scope).groupBy(ARRIVED, DAY, F.col("served_path").alias("asset"))
        return self._with_change(changed, USAGE, served.agg(F.count(F.lit(1)).alias(_COUNT)))

    def _write_totals_report(self) -> None:
        """Write the totals document anew, and note where it is."""
        ranked = us.ranked_usage_totals(self.usage_totals())
        path = f"{self.root}/totals-report/{uuid.uuid4().hex}"
        listed = ranked.filter(self._changes(USAGE).exists())
        write_text_document(totals_document_lines(listed), [F.col("position")], path)
        self.tables.commit(self.tables.state().with_notes(totals_report=path))

    def seed(self, history: DataFrame) -> None:
        """Start from saved requests; repeating the seed changes nothing."""
        state = self.tables.state()
        changed = self._add(state, history.select(*REQUEST_COLUMNS))
        if changed != state:
            self.tables.commit(changed)

    def compact(self) -> None:
        """Put days of the history and of the rejected lines held in small files into fewer ones."""
        self.stored.compact()
        self.tables.compact(REJECTED, _REJECTED_SCHEMA, ARRIVED)

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of log lines (the ``foreachBatch`` function).

        The parsed batch feeds several outputs, so it is kept for the length
        of the call; a lost block is recomputed from the batch's own files.
        """
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self.compact()
        annotated = rq.annotate_lines(lines, self.log_scope).withColumn(ARRIVED, utc_day("file_modified"))
        annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            state = self.tables.state()
            if state.notes.get("batch") != batch_id:
                rejected = annotated.filter(F.col("reason").isNotNull()).select(*_REJECTED_SCHEMA.names)
                state = state.with_pieces(REJECTED, state.pieces(REJECTED) + self.tables.write(rejected, REJECTED, ARRIVED))
                state = self._with_change(state, REJECT_COUNTS, rq.reject_reason_counts(rejected))
            parsed = annotated.filter(F.col("reason").isNull()).select(*REQUEST_COLUMNS, ARRIVED)
            self.tables.commit(self._add(state, parsed).with_notes(batch=batch_id))
        finally:
            annotated.unpersist()
        if self.keys is not None:
            self._write_totals_report()

    def start(self, lines: DataFrame, checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream over ``lines``; progress is saved under ``checkpoint``."""
        writer = lines.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint or f"{self.root}/_checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
