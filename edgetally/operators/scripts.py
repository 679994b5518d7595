"""Audit template sources for the scripts they load from the asset host.

Files are searched for asset-host terms ignoring letter case; every line of a
selected file is checked for a ``<script ... src="...">`` tag that loads a
``.js`` file from a path, and the references are rendered as a Markdown table.
All of it runs as column expressions over the files; splitting a file into
lines is a generator inside the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions.text import escape_html, last_segment, trim_space
from edgetally.operators.ranking import with_position

# A script tag that loads a .js file from a path: the name after the last '/'
# up to the closing quote. Case-insensitive; the leftmost tag on a line wins.
SCRIPT_TAG_PATTERN = r"""(?i)<script\s+[^>]*src=["'][^"']*/([^"']+\.js)["']"""

# Header of the Markdown table, then its separator row.
MARKDOWN_HEADER = "| Repository | File Path | Line Number | Line | Asset Name |"
MARKDOWN_RULE = "| --- | --- | --- | --- | --- |"


def distinct_source_files(files: DataFrame) -> DataFrame:
    """Each (repository, path) once; copies of one file are identical."""
    return files.dropDuplicates(["repository", "filepath"]).select("repository", "filepath", "content")


def _terms(terms: Sequence[str]) -> Column:
    if not terms:
        raise ValueError("at least one search term is required")
    return F.array(*[F.lit(t) for t in terms])


def _mentioned(content: Column, terms: Sequence[str]) -> Column:
    """The terms that a text mentions, ignoring letter case.

    The text is lower-cased once for all terms, as the only entry of an array.
    """
    found = F.transform(
        F.array(F.lower(content)), lambda text: F.filter(_terms(terms), lambda t: F.instr(text, F.lower(t)) > 0)
    )
    return F.get(found, 0)


def search_hits_per_term(files: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row per term and file that mentions it, ignoring letter case."""
    found = _mentioned(F.col("content"), terms)
    return files.select(F.explode(found).alias("search_term"), "repository", "filepath")


def matching_source_files(files: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Files that mention any term, each once, with their text."""
    return files.filter(F.size(_mentioned(F.col("content"), terms)) > 0)


def script_references(selected: DataFrame) -> DataFrame:
    """One row per line that loads a script: line number, escaped line, file name.

    Lines split on LF and are numbered from 1; each is trimmed of white space
    (Unicode spaces included) before matching and escaping.
    """
    lines = selected.select(
        "repository", "filepath", F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "raw")
    )
    trimmed = lines.select(
        "repository",
        "filepath",
        (F.col("pos") + 1).cast("int").alias("linenumber"),
        trim_space(F.col("raw")).alias("trimmed"),
    )
    named = trimmed.withColumn("name", F.regexp_extract(F.col("trimmed"), SCRIPT_TAG_PATTERN, 1))
    return named.filter(F.col("name") != "").select(
        "repository", "filepath", "linenumber", escape_html(F.col("trimmed")).alias("line"), "name"
    )


def script_reference_markdown(refs: DataFrame) -> DataFrame:
    """Markdown table rows numbered from 1: header, rule, then one per reference.

    References are ordered by repository, path and line number. Pipes inside
    values are written as they are. With no reference there are no rows.
    """
    body = F.concat_ws(
        " | ",
        F.col("repository"),
        F.col("filepath"),
        F.col("linenumber").cast("string"),
        F.col("line"),
        F.col("name"),
    )
    rows = with_position(
        refs.select("repository", "filepath", "linenumber", F.concat(F.lit("| "), body, F.lit(" |")).alias("text")),
        [F.col("repository"), F.col("filepath"), F.col("linenumber")],
        name="row_number",
    ).select((F.col("row_number") + 2).cast("int").alias("row_number"), "text")
    spark = refs.sparkSession
    header = spark.createDataFrame([(1, MARKDOWN_HEADER), (2, MARKDOWN_RULE)], "row_number int, text string")
    return header.filter(refs.exists()).unionByName(rows)


def script_assets_inventory_match(refs: DataFrame, inventory_keys: DataFrame) -> DataFrame:
    """Per referenced name: its references and the inventory keys with that file name."""
    names = refs.groupBy("name").agg(F.count(F.lit(1)).alias("reference_count"))
    per_name = inventory_keys.groupBy(last_segment("asset").alias("name")).agg(F.count(F.lit(1)).alias("inventory_keys"))
    return names.join(per_name, "name", "left").select(
        "name", "reference_count", F.coalesce(F.col("inventory_keys"), F.lit(0)).cast("bigint").alias("inventory_keys")
    )


def referenced_script_usage(refs: DataFrame, totals: DataFrame) -> DataFrame:
    """Per referenced name: successful requests of the stored keys with that file name."""
    names = refs.select("name").distinct()
    per_name = totals.groupBy(last_segment("asset").alias("name")).agg(F.sum("request_count").alias("served"))
    return names.join(per_name, "name", "left").select(
        "name", F.coalesce(F.col("served"), F.lit(0)).cast("bigint").alias("request_count")
    )


def unreferenced_served_scripts(totals: DataFrame, refs: DataFrame) -> DataFrame:
    """Stored ``.js`` keys that were served but whose file name no template loads."""
    served = totals.filter(F.col("asset").endswith(".js") & (F.col("request_count") > 0)).withColumn(
        "name", last_segment("asset")
    )
    return served.join(refs.select("name").distinct(), "name", "left_anti").select("asset", "request_count")
