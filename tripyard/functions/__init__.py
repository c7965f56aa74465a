"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import _parse_datatype_string


def schema_names(schema: str) -> list[str]:
    """Column names of a DDL schema string such as ``"a int, b decimal(16,2)"``."""
    return _parse_datatype_string(schema).fieldNames()
