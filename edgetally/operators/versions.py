"""Requests and template lines that still load old versions of stored assets.

Everything known about a file's versions fits one row per family or key of the
inventory, so requests and references each meet a table of the inventory's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.config import DEFAULT_LOG_SCOPE
from edgetally.functions.text import last_segment, strip_prefix_once
from edgetally.functions.versions import name_family, path_family


def _newest(keys: DataFrame, *by: str) -> DataFrame:
    """Per group of keys: the one written last (ties: the smallest), when that was, and the first write."""
    newest = F.min(F.struct((-F.unix_micros("last_modified")).alias("age"), "last_modified", "asset_key"))
    return keys.groupBy(*by).agg(newest.alias("newest"), F.min("last_modified").alias("first_stored")).select(
        *by, "first_stored", F.col("newest.last_modified").alias("newest_stored"),
        F.col("newest.asset_key").alias("replacement"),
    )


def outdated_asset_requests(merged: DataFrame, inventory: DataFrame, log_scope: str = DEFAULT_LOG_SCOPE) -> DataFrame:
    """Per path: requests made after a newer version of the asset was stored.

    A path that is no longer stored is outdated from the first write of any
    version; a stored one from the next write of another. Requests are counted
    per path and second before they meet the inventory.
    """
    keys = inventory.select("asset_key", "last_modified", path_family("asset_key").alias("family"))
    families = _newest(keys, "family")
    later = Window.partitionBy("family").orderBy(F.unix_micros("last_modified").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    stored = keys.select(
        F.col("asset_key").alias("path"), F.lit(True).alias("is_stored"), F.min("last_modified").over(later).alias("next_stored")
    )
    path = F.substring_index(strip_prefix_once("asset", log_scope), "?", 1).alias("path")
    counts = merged.groupBy(path, "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 400).alias("failures")
    )
    superseded = F.when(F.col("is_stored"), F.col("next_stored")).otherwise(F.col("first_stored"))
    return (
        counts.join(stored, "path", "left")
        .withColumn("family", path_family("path"))
        .join(families, "family")
        .withColumn("superseded_at", superseded)
        .filter(F.col("ts") >= F.col("superseded_at"))
        .groupBy("path", "replacement", "superseded_at")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
            F.max("ts").alias("last_requested"),
        )
    )


def script_reference_updates(references: DataFrame, inventory: DataFrame) -> DataFrame:
    """Template lines that load an old or missing version of a script, and the newest stored one.

    Templates name scripts by their file name, so versions may lie in any folder.
    """
    keys = inventory.select("asset_key", "last_modified", last_segment("asset_key").alias("name")).withColumn(
        "family", name_family("name")
    )
    families = _newest(keys, "family").select("family", "newest_stored", "replacement")
    own = keys.groupBy("name").agg(F.max("last_modified").alias("own_stored"))
    return (
        references.select("repository", "filepath", "linenumber", "name", name_family("name").alias("family"))
        .join(own, "name", "left")
        .join(families, "family")
        .filter(F.col("own_stored").isNull() | (F.col("newest_stored") > F.col("own_stored")))
        .select("repository", "filepath", "linenumber", "name", F.col("own_stored").isNotNull().alias("stored"), "replacement")
    )
