"""What the warehouse builds write, table by table, and single-date panels that read one date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.jobs import flights, taxi, warehouse
from tripyard.jobs.warehouse import (
    FLIGHT_TABLES,
    TAXI_TABLES,
    build_flight_tables,
    build_from_files,
    build_taxi_tables,
    flight_dashboard_build,
    rebuild_taxi_by_date,
)
from tripyard.plans import flights as fl
from tripyard.plans import taxi as tx
from tripyard.sources.tables import read_back

from .conftest import normalized


def rows(spark, path, tables):
    df = read_back(spark, path, tables[path.rsplit("/", 1)[1]][0])
    return normalized([tuple(r) for r in df.select(*sorted(df.columns)).collect()])


def test_rebuild_by_date_equals_a_full_load_in_every_table(spark, data_root, tmp_path):
    zones = spark.read.parquet(f"{data_root}/sf0.001/taxi_zones.parquet")
    days = [dt.date(2025, 1, d) for d in (3, 9)]
    trips = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet").where(F.to_date("tpep_pickup_datetime").isin(days))
    build_taxi_tables(spark, trips, zones, f"{tmp_path}/full")
    assert rebuild_taxi_by_date(spark, trips, zones, f"{tmp_path}/dated").count() == 2
    for name in TAXI_TABLES:
        assert rows(spark, f"{tmp_path}/dated/{name}", TAXI_TABLES) == rows(spark, f"{tmp_path}/full/{name}", TAXI_TABLES) != [], name


def test_rebuild_by_date_reads_only_that_date_for_each(spark, data_root, tmp_path, monkeypatch):
    zones = spark.read.parquet(f"{data_root}/sf0.001/taxi_zones.parquet")
    days = [dt.date(2025, 1, d) for d in (3, 9)]
    trips = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet").where(F.to_date("tpep_pickup_datetime").isin(days))
    read = {}
    monkeypatch.setattr(warehouse, "build_taxi_tables", lambda spark, trips, zones, location, day: read.update({day: trips.inputFiles()}))
    rebuild_taxi_by_date(spark, trips, zones, f"{tmp_path}/dated")
    assert list(read) == days
    assert all(files and all(f"biz_date={day}" in file for file in files) for day, files in read.items())


def test_flight_build_holds_what_each_job_returns(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    raw = [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("flights", "airlines", "airports")]
    build_flight_tables(spark, *raw, f"{tmp_path}/dw")
    jobs = {"dim_airline_info": "airline_dim", "dim_airport_info": "airport_dim", "dwd_flight_detail": "flight_detail", "ads_hour_delay_trend": "hour_day_stat"}
    for name in FLIGHT_TABLES:
        df = getattr(flights, jobs.get(name, name.split("_", 1)[1]))(spark, folder)
        assert rows(spark, f"{tmp_path}/dw/{name}", FLIGHT_TABLES) == normalized([tuple(r) for r in df.select(*sorted(df.columns)).collect()]), name


@pytest.mark.parametrize("panel", ["daily_flight_count", "daily_arrival_delay_pct", "hourly_delay_series", "airline_leaderboard", "route_leaderboard", "airport_leaderboard"])
def test_date_panels_push_the_date_into_the_scan(spark, data_root, panel):
    plan = getattr(flights, panel)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year,2015)" in plan and "EqualTo(day,15)" in plan


def test_one_date_of_raw_flights_is_all_of_it(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/flights.parquet")
    for date in ("2015-01-05", "2015-01-15"):
        assert fl.flight_detail(fl.of_date(raw, date)).count() == fl.flight_detail(raw).where(F.col("flight_date") == date).count() > 0


def test_dashboard_holds_every_single_date_panel(spark, data_root):
    folder, date = f"{data_root}/odd", "2015-01-15"
    rows = flight_dashboard_build(spark, folder).where(F.col("flight_date") == date).collect()

    def panel(name, *columns):
        return normalized([tuple(r[c] for c in columns) for r in rows if r["panel"] == name])

    def single(name, *columns):
        return normalized([tuple(r[c] for c in columns) for r in getattr(flights, name)(spark, folder, date).collect()])

    assert panel("flights", "value") == normalized([(float(flights.daily_flight_count(spark, folder, date).first()[0]),)])
    assert panel("arrival_delay_pct", "value") == single("daily_arrival_delay_pct", "arrival_delay_pct")
    assert panel("hour_departure", "value") == single("hourly_delay_series", "departure_delay_pct")
    assert panel("hour_arrival", "value") == single("hourly_delay_series", "arrival_delay_pct")
    assert panel("airline", "position", "label", "value") == single("airline_leaderboard", "rank_no", "airline", "arrival_delay_pct")
    assert panel("route", "position", "code", "value") == single("route_leaderboard", "rank_no", "route_code", "arrival_delay_pct")
    assert panel("airport", "position", "label", "value") == single("airport_leaderboard", "rank_no", "airport", "departure_delay_pct")


def test_build_from_landed_files(spark, tmp_path):
    """Carriers, flights, zones and trips here are made up for the test."""
    flight = dict.fromkeys(fl.RAW_FLIGHT_COLUMNS, "") | {"year": "2015", "month": "1", "day": "5", "airline": "AA", "origin_airport": "XXA", "destination_airport": "XXB"}
    lines = [",".join(fl.RAW_FLIGHT_COLUMNS)] + [",".join((flight | {"day": d}).values()) for d in ("5", "6")]
    (tmp_path / "flights.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "airlines.csv").write_text('code,name\nAA,"Alpha, Inc."\n')
    (tmp_path / "airports.csv").write_text("code,name,city,state,country,lat,lng\nXXA,First,Town,ST,US,1.5,2.5\n")
    (tmp_path / "zones.csv").write_text("LocationID,Borough,Zone,service_zone\n1,North,Quay,Boro\n2,South,,\n")
    trip = {c: F.lit(None).cast(t) for c, t in tx.RAW_TRIP_TYPES.items()} | {
        "tpep_pickup_datetime": F.timestamp_seconds(F.lit(1735700000)), "tpep_dropoff_datetime": F.timestamp_seconds(F.lit(1735700600)),
        "PULocationID": F.lit(1).cast("long"), "DOLocationID": F.lit(2).cast("long"),
    }
    spark.range(1).select(*[trip[c].alias(c) for c in tx.RAW_TRIP_COLUMNS]).write.parquet(f"{tmp_path}/trips")
    files = {n: f"{tmp_path}/{n}.csv" for n in ("flights", "airlines", "airports", "zones")}
    counts = {r["table_name"]: r["cnt"] for r in build_from_files(spark, **files, trips=f"{tmp_path}/trips", location=f"{tmp_path}/dw").collect()}
    assert set(counts) == set(FLIGHT_TABLES) | set(TAXI_TABLES)
    assert counts["dim_airline_info"] == 1 and counts["dwd_flight_detail"] == 2 and counts["dim_taxi_zone"] == 2 and counts["dwd_taxi_trip_detail"] == 1


def test_latest_zone_panel_scans_the_trips_once(spark, data_root):
    plan = taxi.latest_zone_leaderboard(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "taxi_trips" not in plan  # only the frozen ranking is read twice
