"""The asset store listing: one row per key, contents never read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.schemas import INVENTORY_SCHEMA
from edgetally.sources.missing import read_or_empty


def inventory_keys(inventory: DataFrame) -> DataFrame:
    """Keys exactly as listed: case, spaces, folder markers and prefixes kept."""
    return inventory.select(F.col("asset_key").alias("asset"))


def list_asset_store(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` as an inventory, keys relative to ``root``.

    A missing store lists zero keys. The listing is partial: Spark's file
    source leaves out empty objects and names that start with ``_`` or ``.``.
    Where those matter, use ``read_inventory_report``.
    """
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/")

    def read() -> DataFrame:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(root)
            .select("path", "length", "modificationTime")
        )
        key = F.regexp_extract(F.col("path"), r"\Q" + marker + r"\E/(.*)$", 1)
        return files.select(
            key.alias("asset_key"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("last_modified"),
            F.lit(None).cast("string").alias("etag"),
            F.lit(None).cast("string").alias("storage_class"),
        )

    return read_or_empty(spark, INVENTORY_SCHEMA, read)


# Columns of an inventory report and what they are here.
REPORT_COLUMNS = {
    "Key": "asset_key",
    "Size": "size_bytes",
    "LastModifiedDate": "last_modified",
    "ETag": "etag",
    "StorageClass": "storage_class",
}


def read_inventory_report(spark: SparkSession, folder: str) -> DataFrame:
    """The complete listing from the inventory report the storage service delivers.

    ``folder`` holds ``manifest.json``, which names the report's headerless
    CSV files (relative to the folder) and their columns; keys are
    URL-encoded. Other files in the folder don't count. Without a manifest
    the listing is empty; a named file that is missing or unreadable fails
    the job.
    """
    schema = "fileSchema string, files array<struct<key: string>>"
    options = {"multiLine": True, "mode": "FAILFAST"}
    manifest = read_or_empty(
        spark, T.StructType.fromDDL(schema), lambda: spark.read.options(**options).schema(schema).json(f"{folder}/manifest.json")
    ).first()
    if manifest is None or not manifest.files:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    columns = ", ".join(f"`{name.strip()}` string" for name in manifest.fileSchema.split(","))
    rows = spark.read.schema(columns).csv(
        [f"{folder}/{file.key}" for file in manifest.files], mode="FAILFAST", escape='"', ignoreLeadingWhiteSpace=False
    )
    types = {f.name: f.dataType for f in INVENTORY_SCHEMA.fields}
    values = {name: F.url_decode("Key") if name == "Key" else F.col(name) for name in REPORT_COLUMNS}
    return rows.select(*(values[name].cast(types[to]).alias(to) for name, to in REPORT_COLUMNS.items()))
