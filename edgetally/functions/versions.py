"""Tell which file names are versions of one file.

Builds put a version number or a content hash into a file's name
(``app-1.4.2.js``, ``app.3f9a2c.js``). Without these parts, the names of all
versions are the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgetally.functions.text import last_segment

# Whole parts of a name: digits, perhaps behind a "v", or a hexadecimal hash.
_VERSION_PART = r"^(?:v?[0-9]+|(?=[a-f]*[0-9])[0-9a-f]{6,})\z"


def name_family(name: Column | str) -> Column:
    """The name's parts between '-' and '.', without those after the first that tell a version."""
    parts = F.split(name, "[-.]", -1)
    kept = F.filter(parts, lambda part, i: (i == 0) | ~part.rlike(_VERSION_PART))
    return F.array_join(kept, "-")


def path_family(path: Column | str) -> Column:
    """The same for a whole path: versions lie in one folder."""
    folder = F.regexp_extract(path, "(?s)^.*/", 0)
    return F.concat(folder, name_family(last_segment(path)))
