"""Table writes and read-backs: whole-table replace, per-date replace, keyed upsert, row counts.

Tables are plain Parquet folders.  Dated tables are partitioned by their date
column and written with dynamic partition overwrite, so a rerun replaces only
the dates it produces and leaves every other date as it was.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table whole."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, date_col: str) -> None:
    """Replace only the ``date_col`` partitions present in ``df``; other dates stay untouched.

    A rebalance on the date column lets adaptive execution split a date that is
    far larger than the rest into several writers, so each output file has a
    sensible size whatever the skew, instead of one file per task per date.
    """
    (
        df.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """Append rows to a partitioned table, never rewriting what is already there."""
    df.write.mode("append").partitionBy(part_col).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_back(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a written table with its declared schema and column order.

    An explicit schema keeps a text date partition column as text (partition
    inference would turn ``flight_date`` into a date).  A table that was
    never written (an empty result) reads as empty.
    """
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not path_exists(spark, path):
        return empty_like(spark, st)
    df = spark.read.schema(st).parquet(path)
    return df.select(*st.fieldNames())


def empty_like(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty table with the given schema."""
    return spark.createDataFrame([], schema)


def upsert_by_key(
    current: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Keep, per key, the row that is last by ``order``; a newer row replaces the older.

    ``max_by`` over a struct is a declarative aggregate, so Spark combines it
    map-side before the shuffle: a key with many versions never gathers all of
    them in one task.  Rows with a NULL key are left out.
    """
    rows = changes if current is None else current.unionByName(changes)
    value_cols = [c for c in rows.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order_cols)).alias("_latest")
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return rows.where(cond).groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, cnt)`` row per table, in the given order; an empty table gives 0."""
    parts = []
    for i, (name, df) in enumerate(tables.items()):
        parts.append(df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(i).alias("_i"), F.lit(name).alias("table_name"), "cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_i").select("table_name", F.col("cnt").cast("long").alias("cnt"))


def register_tables(spark: SparkSession, database: str, location: str, tables: Mapping[str, tuple[str, str | None]]) -> list[str]:
    """Create the database and its external Parquet tables when absent; return the table names.

    ``tables`` maps a table name to ``(ddl_schema, partition_column_or_None)``;
    each table lives in ``<location>/<name>``.  A new table over a folder that
    holds partitions already sees them; only then are they listed.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    existing = {t.name for t in spark.catalog.listTables(database)}
    for name, (ddl, part) in tables.items():
        if name in existing:
            continue
        clause = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}) USING parquet{clause} LOCATION '{location}/{name}'"
        )
        if part and path_exists(spark, f"{location}/{name}"):
            spark.catalog.recoverPartitions(f"`{database}`.`{name}`")
    return sorted(t.name for t in spark.catalog.listTables(database))


def add_partition(spark: SparkSession, database: str, name: str, column: str, value: str) -> None:
    """Make a catalog table see one partition folder, without listing the others."""
    spark.sql(f"ALTER TABLE `{database}`.`{name}` ADD IF NOT EXISTS PARTITION (`{column}` = '{value}')")


def insert_partitions(df: DataFrame, database: str, name: str) -> None:
    """As ``overwrite_partitions`` for a catalog table, which then knows the partitions written; no folder is listed."""
    spark, mode = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    rows = df.select(*spark.table(f"`{database}`.`{name}`").columns)
    spark.conf.set(mode, "dynamic")  # inserts into catalog tables take the mode from the session alone
    try:
        rows.hint("rebalance", rows.columns[-1]).write.insertInto(f"`{database}`.`{name}`", overwrite=True)
    finally:
        spark.conf.set(mode, before)
