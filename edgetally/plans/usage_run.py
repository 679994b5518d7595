"""The full usage run: logs and saved history in; history, failures and totals out.

Steps, in order:

1. Parse the log lines, keep distinct requests and merge them with the saved
   history (union distinct, so a rerun over the same logs changes nothing).
2. Write the merged history. The rest of the run reads it back from there,
   which cuts the lineage and computes the merge once.
3. Write the failed requests as JSON Lines, skipped when there are none.
4. Write the total usage report ``{"id": "total", "assetAccessCount": {...}}``
   with assets from most to least used.

Nothing is written when the inventory or the merged requests are empty.
Optionally the history is also exported as saved-history JSON documents, and
a caller's ``Observation`` collects the run's counts during the history write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgetally.config import UsageSettings
from edgetally.operators import requests as rq
from edgetally.operators import usage as us
from edgetally.operators.reports import totals_document_lines
from edgetally.sinks.documents import request_documents, write_json_arrays, write_text_document
from edgetally.sinks.history_table import read_history, write_history_table
from edgetally.sources.inventory import inventory_keys

RANKED_SCHEMA = "asset string, request_count bigint, position int"


@dataclass(frozen=True)
class UsageRunOutputs:
    """Where one run writes its three outputs."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def failures(self) -> str:
        return f"{self.root}/failed-asset-requests"

    @property
    def totals(self) -> str:
        return f"{self.root}/successful-asset-requests"

    @property
    def history_json(self) -> str:
        return f"{self.root}/raw-asset-access-data"


def run_usage_job(
    spark: SparkSession,
    lines: DataFrame,
    inventory: DataFrame,
    history: DataFrame,
    outputs: UsageRunOutputs,
    settings: UsageSettings = UsageSettings(),
    export_history_json: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Run the job and return the ranked totals per scoped inventory key.

    ``lines`` has ``log_file``, ``file_modified`` and ``line``; ``history``
    holds usable saved requests (see ``sources.history``). With an
    ``observation``, its ``get`` holds the merged, successful and failed
    request counts once the history is written.
    """
    keys = us.scoped_inventory(inventory_keys(inventory), settings.asset_scope)
    parsed = rq.parsed_requests(rq.annotate_lines(lines, settings.log_scope))
    # The saved history is checked first: when it has rows, the logs need no
    # separate emptiness check.
    if keys.isEmpty() or (history.isEmpty() and parsed.isEmpty()):
        return spark.createDataFrame([], RANKED_SCHEMA)

    merged = rq.merge_history(parsed, history)
    if observation is not None:
        merged = merged.observe(
            observation,
            F.count(F.lit(1)).alias("merged_requests"),
            F.count_if(F.col("status_code") < 400).alias("successful"),
            F.count_if(F.col("status_code") >= 400).alias("failed"),
        )
    write_history_table(merged, outputs.history)
    saved = read_history(spark, outputs.history)
    if export_history_json:
        write_json_arrays(request_documents(saved), outputs.history_json)
    if settings.only_day is not None:
        saved = read_history(spark, outputs.history, settings.only_day)

    # One small aggregate over the written status column decides both the
    # failure write and whether the totals map lists the inventory.
    seen = saved.agg(
        F.count_if(F.col("status_code") < 400).alias("successful"),
        F.count_if(F.col("status_code") >= 400).alias("failed"),
    ).first()
    if seen["failed"] > 0:
        failures = request_documents(rq.failed(saved)).select(F.col("doc").alias("value"))
        failures.write.mode("errorifexists").text(outputs.failures)

    ranked = us.ranked_usage_totals(us.usage_totals(saved, keys, settings.log_scope))
    listed = ranked if seen["successful"] > 0 else ranked.limit(0)
    write_text_document(totals_document_lines(listed), [F.col("position")], outputs.totals)
    return ranked
