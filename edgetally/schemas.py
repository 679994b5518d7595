"""Fixed schemas of the tables the package reads and writes."""

from pyspark.sql import types as T

# One row per line of a delivered log file.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# One request: the fact table of every report.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_type", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
    ]
)

REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]

# The saved-history document: a JSON array of these objects. The status may be a
# number or text. Read as a string, each number would be fetched from the file again.
HISTORY_JSON_SCHEMA = T.StructType(
    [
        T.StructField("requestType", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("statusCode", T.VariantType()),
    ]
)

# One key of the asset store listing.
INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("asset_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("storage_class", T.StringType()),
    ]
)

FAILURE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("failure_code", T.IntegerType()),
        T.StructField("failure_count", T.LongType()),
    ]
)

USAGE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField(
            "asset_access_count",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("asset", T.StringType()),
                        T.StructField("request_count", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)

SOURCE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("repository", T.StringType()),
        T.StructField("filepath", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
