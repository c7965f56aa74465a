"""Taxi trips loaded as their files land: each file once, and only the dates it touches rebuilt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.warehouse import TAXI_TABLES, Tables, write_taxi_layers
from ..plans import taxi as tx
from ..session import use_utc


def take_trip_files(spark: SparkSession, landing: str, zones_raw: DataFrame, location: str, checkpoint: str, files_at_once: int = 1000) -> list[dt.date]:
    """Load the trip files below ``landing`` that no earlier run has taken into the taxi tables at ``location``; return the dates rebuilt.

    ``checkpoint`` remembers the files taken.  The rows of each batch of files get partitions
    of their own in the raw copy, below their business date, so that a batch repeated after a
    failure replaces itself.  Then every layer is rebuilt for the dates concerned, from all
    rows these dates have by now.  Without new files nothing is written but the zone tables.
    """
    use_utc(spark)
    tables = Tables(spark, location, TAXI_TABLES)
    tables.write("ods_taxi_zone", tx.zone_ods(zones_raw))
    tables.write("dim_taxi_zone", tx.zone_dim(zones_raw))
    schema = ", ".join(f"{c} {tx.RAW_TRIP_TYPES[c]}" for c in tx.RAW_TRIP_COLUMNS)
    trips = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).option("recursiveFileLookup", "true").parquet(landing)

    rebuilt: set[dt.date] = set()

    def load(batch: DataFrame, number: int) -> None:
        rows = tx.taxi_ingest(batch).withColumn("load", F.lit(number))
        raw = tables.path("ods_yellow_taxi_trip")
        rows.hint("rebalance", "biz_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("biz_date", "load").parquet(raw)
        written = spark.read.schema(f"{tx.TRIP_INGEST_SCHEMA}, load int").parquet(raw).where(F.col("load") == number)
        days = [r["biz_date"] for r in written.select("biz_date").distinct().collect()]
        rebuilt.update(days)
        if days:
            write_taxi_layers(tables, tables.write, lambda name: tables.read(name).where(F.col("biz_date").isin(days)))

    trips.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return sorted(rebuilt)
