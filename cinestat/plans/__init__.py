"""End-to-end analyses: one function per question, each taking a Spark
session and the folder that holds the catalogue's parquet tables.

``plans/sql`` holds, for many analyses, an independent SQL statement of the
same result over the raw tables (written for DuckDB), used by the tests to
check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of an analysis' result, by analysis name."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    folder = resources.files(__name__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
