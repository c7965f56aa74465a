"""DuckDB statements that state, independently of Spark, what each job returns.

Each ``<name>.sql`` file runs over the raw input tables registered as views
under their own names; the tests compare the Spark job's rows with its rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
