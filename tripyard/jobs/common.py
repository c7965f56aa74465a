"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir, use_utc
from ..sources.files import read_table


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on (UTC dates and hours)."""
    use_utc(spark)


def inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from ``data_dir``."""
    prepare(spark)
    return [read_table(spark, data_dir, n) for n in names]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of job ``name``."""
    return new_run_dir(spark, name)
