"""Reference SQL (DuckDB dialect) stating what each report returns.

The SQL reads the job's tables registered as views under their names. Each
report's file holds its final SELECT; ``requests_base.sql`` holds the shared
steps (line parsing, merged history, successes, inventory keys) that every
file may use. Tests compare the Spark reports with these statements.
"""

from __future__ import annotations

from importlib import resources

_BASE = "requests_base.sql"


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != _BASE
    )


def with_shared_steps(body: str) -> str:
    """A full statement: the shared steps, then ``body``."""
    base = (resources.files(__package__) / _BASE).read_text(encoding="utf-8")
    return f"{base}\n{body}"


def reference_sql(name: str) -> str:
    """The full statement for the report ``name``."""
    return with_shared_steps((resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8"))
