"""Readers for the raw inputs: CSV text, lookup CSV, Parquet trip files and JSON event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_csv(spark: SparkSession, path: str, columns: Sequence[str], escape: str = '"') -> DataFrame:
    """Comma-separated, quote-aware text with one header line; every column kept as text.

    Empty fields come back as ``''`` rather than NULL, the way a text-table
    reader presents them, so an empty field passes a NOT NULL filter.  Fields
    missing from a short line are also ``''``.  ``escape`` defaults to the
    doubled-quote convention; pass ``'\\\\'`` for backslash-escaped quotes.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = spark.read.schema(schema).csv(path, header=True, escape=escape, mode="PERMISSIVE")
    return df.fillna("")


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A small lookup CSV with a header line and inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A raw Parquet file (or folder) with the schema from its footer."""
    return spark.read.parquet(path)


def read_event_log(spark: SparkSession, path: str, schema: T.StructType | str, time_field: str = "event_time") -> DataFrame:
    """A UTF-8 JSON Lines event log read strictly: a bad line or a bad event time is an error.

    Blank lines are skipped.  The event time must be ``yyyy-MM-dd HH:mm:ss``.
    """
    df = spark.read.schema(schema).json(path, mode="FAILFAST")
    return df.withColumn(
        time_field,
        F.when(
            F.col(time_field).rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
            F.col(time_field),
        ).otherwise(F.raise_error(F.concat(F.lit("bad event time: "), F.coalesce(F.col(time_field), F.lit("NULL"))))),
    )
