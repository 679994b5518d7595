"""The script audit: search sources, extract script references, write Markdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators import scripts as sc
from edgetally.runtime import checkpointed
from edgetally.sinks.documents import write_text_document


def audit_script_references(files: DataFrame, terms: Sequence[str], markdown_path: str | None = None) -> DataFrame:
    """Return the script references of the files that mention a term.

    Copies of a file are identical, so files are searched before repeats are
    removed and only matching text is shuffled. Raises ``ValueError`` when no
    term is given, before anything is written. When ``markdown_path`` is set the
    table is written there, only if there is at least one reference; the files
    are searched once for the table and the result.
    """
    if not terms:
        raise ValueError("at least one search term is required")
    selected = sc.distinct_source_files(sc.matching_source_files(files, terms))
    refs = sc.script_references(selected)
    if markdown_path:
        refs = checkpointed(refs)
        write_text_document(sc.script_reference_markdown(refs), [F.col("row_number")], markdown_path)
    return refs
