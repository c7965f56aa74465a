"""Taxi summaries kept current by daily deliveries of finished trips, without a rescan of earlier ones.

Each delivery leaves its counts and exact sums, by business date, pickup hour and pickup
zone.  A summary is what the deliveries' parts add up to, so trips that come late for an
earlier date change that date, and nothing is rounded before the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import taxi as tx
from ..session import shared_dir, use_utc
from ..sources.tables import overwrite_partitions, path_exists
from .common import run_dir
from .taxi import detail_frame
from .warehouse import TAXI_TABLES, Tables

PARTS = "taxi_delivery_parts"


def delivery_parts(spark: SparkSession, location: str) -> DataFrame | None:
    """What each delivery has added so far; None before the first."""
    path = f"{location}/{PARTS}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def add_deliveries(spark: SparkSession, trips: DataFrame, location: str) -> None:
    """Add delivered trips (detail rows with their ``delivery_date``) to the day, zone and hour summaries at ``location``.

    A delivery that comes again, as after a failure, replaces what it added before.
    """
    use_utc(spark)
    shared_dir(spark)
    new = tx.trip_rollup(trips, keys=["delivery_date"]).checkpoint()
    dates = new.select("delivery_date", "biz_date")
    before = delivery_parts(spark, location)
    if before is not None:
        dates = dates.unionByName(before.join(F.broadcast(dates.select("delivery_date").distinct()), "delivery_date", "left_semi").select(*dates.columns))
    changed = [r["biz_date"] for r in dates.select("biz_date").distinct().collect()]  # calendar dates
    overwrite_partitions(new, f"{location}/{PARTS}", "delivery_date")
    tables = Tables(spark, location, TAXI_TABLES)
    stored = delivery_parts(spark, location)
    if stored is not None and changed:
        for name, summary in tx.summaries(stored.where(F.col("biz_date").isin(changed)), without=["delivery_date"]).items():
            tables.write(name, summary)


def delivery_history(parts: DataFrame) -> DataFrame:
    """Per delivery and business date among its trips: trips delivered, and the date's figures after this delivery."""
    each = tx.merged_parts(parts, "delivery_date", "biz_date")
    after = each.select("delivery_date", "biz_date", F.col("trip_cnt").alias("new_trip_cnt"))
    so_far = after.join(each.withColumnRenamed("delivery_date", "earlier"), "biz_date").where("earlier <= delivery_date")
    total = tx.merged_parts(so_far, "delivery_date", "biz_date", "new_trip_cnt", without=["earlier"])
    figures = tx.taxi_daily_overview(tx.day_stat(total, "delivery_date", "new_trip_cnt"), "delivery_date", "new_trip_cnt")
    return figures.select("delivery_date", "biz_date", "new_trip_cnt", "trip_cnt", "valid_trip_cnt", "total_amount", "avg_amount", "abnormal_rate")


def taxi_summary_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all trips by their dropoff date: the backlog at once, the last three days one by one; return the history."""
    location = run_dir(spark, "taxi_deliveries")
    trips = detail_frame(spark, data_dir).withColumn("delivery_date", F.to_date("dropoff_time"))
    overwrite_partitions(trips, f"{location}/delivered", "delivery_date")
    delivered = spark.read.parquet(f"{location}/delivered")
    days = sorted(r["delivery_date"] for r in delivered.select("delivery_date").distinct().collect())
    for some in (days[:-3], *[[day] for day in days[-3:]]):
        add_deliveries(spark, delivered.where(F.col("delivery_date").isin(some)), location)
    return delivery_history(delivery_parts(spark, location))
