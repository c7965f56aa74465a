"""Order-based results under coalesce and union, strict bodies and dates, and corrected backfills.

All messages and trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.jobs.warehouse import TAXI_TABLES, build_taxi_tables
from tripyard.plans import bikes as bk
from tripyard.plans import flights as fl


def test_late_events_do_not_depend_on_task_numbers(spark, data_root):
    decoded = bk.decode_events(spark.read.parquet(f"{data_root}/sf0.001/bike_messages.parquet"))
    late = bk.late_events(decoded)
    want = sorted(map(tuple, late.collect()))
    assert want and sorted(map(tuple, bk.late_events(decoded).coalesce(1).collect())) == want
    other = late.limit(0)
    for both in (late.union(other), other.union(bk.late_events(decoded)), late.union(late).distinct()):
        assert sorted(map(tuple, both.collect())) == want


def test_bodies_are_one_json_object(spark):
    bodies = ['{"trip_id":"a"}', '{"trip_id":"b"} xyz', '{"trip_id":"c"} {"trip_id":"d"}', '{"trip_id":"e","start_lng":"NaN","end_lng":1.5}', "[1]", None]
    rows = [(i, 0, dt.datetime(2024, 5, 18), b) for i, b in enumerate(bodies)]
    msgs = spark.createDataFrame(rows, bk.MESSAGE_SCHEMA)
    got = {r.trip_id: (r.start_lng, r.end_lng) for r in bk.decode_events(msgs).collect()}
    assert got == {"a": (None, None), "e": (None, 1.5)}
    assert {r.msg_offset for r in bk.quarantine(msgs).where("reason = 'not_json'").collect()} == {1, 2, 4, 5}


@pytest.mark.parametrize("parts,date", [(("2015", "1", "5"), "2015-01-05"), (("2015", "01", "155"), None), (("2015", "123", "1"), None), (("2015", "2", "30"), None)])
def test_dates_from_parts(spark, parts, date):
    row = spark.range(1).select(fl.date_from_parts(*[F.lit(p) for p in parts]).alias("d")).first()
    assert row.d == date


def test_a_corrected_date_replaces_every_table(spark, data_root, tmp_path):
    trips = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    zones = spark.read.parquet(f"{data_root}/sf0.001/taxi_zones.parquet")
    days = [dt.datetime(2025, 1, d, 12) for d in (3, 4)]
    two = trips.where("tpep_dropoff_datetime is not null").limit(1)
    made = lambda drop: two.crossJoin(spark.createDataFrame([(d,) for d in days], "d timestamp")).withColumns(
        {"tpep_pickup_datetime": F.col("d"), "tpep_dropoff_datetime": F.when(F.lit(drop), F.col("d") + F.expr("interval 5 minutes"))}).drop("d")
    out = str(tmp_path / "taxi")
    before = {r.table_name: r.cnt for r in build_taxi_tables(spark, made(True), zones, out).collect()}
    day = days[0].date()
    after = {r.table_name: r.cnt for r in build_taxi_tables(spark, made(False), zones, out, day).collect()}
    # The raw copy keeps the trip; without a dropoff time nothing else of that date is left.
    assert after == {n: int(n == "ods_yellow_taxi_trip") for n in after} and len(after) == sum(p is not None for _, p in TAXI_TABLES.values())
    for name in after:
        kept = spark.read.parquet(f"{out}/{name}").where(F.col("biz_date") == F.lit(days[1].date())).count()
        assert kept * 2 == before[name]
    # A date without source rows changes nothing.
    again = build_taxi_tables(spark, made(False).limit(0), zones, out, days[1].date())
    assert {r.table_name: r.cnt * 2 for r in again.collect()} == {n: before[n] for n in after}
