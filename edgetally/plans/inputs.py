"""The job's inputs as named Parquet tables in one folder, and the frames built on them.

Each accessor returns a fresh lazy plan; nothing is computed until an action.
With ``history_table`` (a history written by a usage run or an append), the
merged requests are read from it instead of being parsed and deduplicated from
the raw logs again, so reports over a large store parse each log line once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgetally.config import DEFAULT_ASSET_SCOPE, DEFAULT_LOG_SCOPE
from edgetally.operators import requests as rq
from edgetally.operators.usage import scoped_inventory
from edgetally.schemas import (
    FAILURE_REPORT_SCHEMA,
    INVENTORY_SCHEMA,
    LOG_LINE_SCHEMA,
    REQUEST_SCHEMA,
    SOURCE_FILE_SCHEMA,
    USAGE_REPORT_SCHEMA,
)
from edgetally.sources.history import quarantined_history, read_history_table, usable_history
from edgetally.sources.inventory import inventory_keys
from edgetally.sources.logs import log_lines_from_table
from edgetally.sources.missing import read_or_empty
from edgetally.sources.source_files import source_files_from_table
from edgetally.sources.tables import read_table

LOG_LINES = "access_log_lines"
INVENTORY = "asset_inventory"
HISTORY = "request_history"
FAILURE_REPORT = "failure_report_prior"
USAGE_REPORTS = "usage_report_prior"
SOURCE_FILES = "source_files"

SCHEMAS = {
    LOG_LINES: LOG_LINE_SCHEMA,
    INVENTORY: INVENTORY_SCHEMA,
    HISTORY: REQUEST_SCHEMA,
    FAILURE_REPORT: FAILURE_REPORT_SCHEMA,
    USAGE_REPORTS: USAGE_REPORT_SCHEMA,
    SOURCE_FILES: SOURCE_FILE_SCHEMA,
}


@dataclass
class JobInputs:
    spark: SparkSession
    folder: str
    log_scope: str = DEFAULT_LOG_SCOPE
    asset_scope: str = DEFAULT_ASSET_SCOPE
    history_table: str | None = None

    def table(self, name: str) -> DataFrame:
        """The stored table; one that doesn't exist yet reads as empty."""
        return read_or_empty(self.spark, SCHEMAS[name], lambda: read_table(self.spark, self.folder, name))

    def lines(self) -> DataFrame:
        return log_lines_from_table(self.table(LOG_LINES))

    def annotated(self) -> DataFrame:
        return rq.annotate_lines(self.lines(), self.log_scope)

    def parsed(self) -> DataFrame:
        return rq.parsed_requests(self.annotated())

    def new_requests(self) -> DataFrame:
        return rq.distinct_requests(self.parsed())

    def raw_history(self) -> DataFrame:
        return self.table(HISTORY)

    def history(self) -> DataFrame:
        return usable_history(self.raw_history())

    def quarantine(self) -> DataFrame:
        return quarantined_history(self.raw_history())

    def merged(self) -> DataFrame:
        if self.history_table:
            return read_history_table(self.spark, self.history_table)
        # One distinct over both sides: deduplicating the new requests first
        # would add a shuffle without changing the result.
        return rq.merge_history(self.parsed(), self.history())

    def inventory(self) -> DataFrame:
        return self.table(INVENTORY)

    def keys(self) -> DataFrame:
        return scoped_inventory(inventory_keys(self.inventory()), self.asset_scope)

    def failure_report(self) -> DataFrame:
        return self.table(FAILURE_REPORT)

    def usage_reports(self) -> DataFrame:
        return self.table(USAGE_REPORTS)

    def source_files(self) -> DataFrame:
        return source_files_from_table(self.table(SOURCE_FILES))
