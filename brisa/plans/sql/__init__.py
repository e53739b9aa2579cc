"""Expected-result SQL: plain DuckDB-dialect statements of what some jobs return.

Each file is named after the job it states and reads the tables by their own
names (``responses``, ``locations``, ``aq_measurements``, ``stations``,
``countries``). Tests run them on DuckDB over the same Parquet files and
compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The expected-result SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
