"""Taxi transforms and quality rules on hand-built rows, plus warehouse invariants.

Trip records and zone names built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tripyard.jobs import warehouse
from tripyard.plans import quality as qa
from tripyard.plans import taxi as tx
from tripyard.sources.files import read_table

TRIP_SCHEMA = ", ".join(f"{c} {tx.RAW_TRIP_TYPES[c]}" for c in tx.RAW_TRIP_COLUMNS)


def _trips(spark, rows):
    full = []
    for r in rows:
        rec = {c: None for c in tx.RAW_TRIP_COLUMNS}
        rec.update({"VendorID": 1, "PULocationID": 1, "DOLocationID": 2, "fare_amount": 10.0, "total_amount": 12.5, "trip_distance": 1.5})
        rec.update(r)
        full.append(tuple(rec[c] for c in tx.RAW_TRIP_COLUMNS))
    return spark.createDataFrame(full, TRIP_SCHEMA)


def _zones(spark):
    return spark.createDataFrame([(1, "Queens", "A", "x"), (2, "Bronx", "B", "y"), (2, "Bronx", "B2", "y"), (None, "N", "N", None)],
                                 "LocationID long, Borough string, Zone string, service_zone string")


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_detail_key_flags_and_zone_copies(spark):
    trips = _trips(spark, [
        {"tpep_pickup_datetime": _ts("2025-01-15 10:00:00"), "tpep_dropoff_datetime": _ts("2025-01-15 10:10:30")},
        {"tpep_pickup_datetime": _ts("2025-01-15 23:59:59"), "tpep_dropoff_datetime": _ts("2025-01-15 23:00:00"), "fare_amount": -1.0, "PULocationID": 264},
        {"tpep_pickup_datetime": _ts("2025-01-16 00:00:00"), "tpep_dropoff_datetime": None},
        {"tpep_pickup_datetime": None, "tpep_dropoff_datetime": _ts("2025-01-16 00:00:00")},
        {"tpep_pickup_datetime": _ts("2025-01-15 08:00:00"), "tpep_dropoff_datetime": _ts("2025-01-15 08:01:00"), "total_amount": 12345678.9, "VendorID": None, "trip_distance": None},
    ])
    detail = tx.taxi_detail(tx.taxi_ingest(trips), tx.zone_dim(_zones(spark))).collect()
    assert len(detail) == 6  # three kept trips, each doubled by dropoff zone 2 listed twice
    first = [r for r in detail if r["pickup_hour"] == 10]
    assert len(first) == 2 and {r["dropoff_zone"] for r in first} == {"B", "B2"}
    assert first[0]["trip_duration_sec"] == 630 and first[0]["is_valid_location"] == 1
    expected = hashlib.md5("1|2025-01-15 10:00:00|2025-01-15 10:10:30|1|2|12.5".encode()).hexdigest()
    assert first[0]["trip_id"] == expected
    late = [r for r in detail if r["pickup_hour"] == 23]
    assert late[0]["trip_duration_sec"] == -3599 and late[0]["is_valid_amount"] == 0 and late[0]["is_valid_location"] == 0
    big = [r for r in detail if r["pickup_hour"] == 8][0]
    assert big["trip_id"] == hashlib.md5("2025-01-15 08:00:00|2025-01-15 08:01:00|1|2|12345678.9".encode()).hexdigest()
    assert big["is_valid_distance"] == 0


def test_day_stat_invariants_and_exact_money(spark):
    trips = _trips(spark, [
        {"tpep_pickup_datetime": _ts("2025-01-15 10:00:00"), "tpep_dropoff_datetime": _ts("2025-01-15 10:30:00"), "total_amount": 0.1},
        {"tpep_pickup_datetime": _ts("2025-01-15 11:00:00"), "tpep_dropoff_datetime": _ts("2025-01-15 11:30:00"), "total_amount": 0.2},
        {"tpep_pickup_datetime": _ts("2025-01-15 11:05:00"), "tpep_dropoff_datetime": _ts("2025-01-15 11:35:00"), "total_amount": 0.005, "fare_amount": -2.0},
        {"tpep_pickup_datetime": _ts("2025-01-15 12:00:00"), "tpep_dropoff_datetime": _ts("2025-01-15 12:30:00"), "total_amount": None},
    ])
    detail = tx.taxi_detail(tx.taxi_ingest(trips), tx.zone_dim(_zones(spark).where("Zone <> 'B2'")))
    day = tx.taxi_daily_overview(tx.taxi_day_stat(detail)).collect()[0]
    assert day["trip_cnt"] == 4 and day["valid_trip_cnt"] + day["abnormal_trip_cnt"] == 4
    assert day["total_amount"] == 0.31  # 0.305 rounded half away from zero
    assert day["avg_amount"] == 0.1  # 0.305 / 3 = 0.10166...
    assert day["abnormal_rate"] == 0.5
    hours = tx.pickup_hour_trend(tx.pickup_hour_stat(detail))
    assert hours.agg(F.sum("trip_cnt")).first()[0] == 4


def test_rule_results_long_format_from_one_scan(spark):
    trips = _trips(spark, [
        {"tpep_pickup_datetime": _ts("2025-01-15 10:00:00"), "tpep_dropoff_datetime": _ts("2025-01-15 10:30:00"), "trip_distance": -1.0},
        {"tpep_pickup_datetime": _ts("2025-01-15 11:00:00"), "tpep_dropoff_datetime": _ts("2025-01-15 11:30:00")},
    ])
    detail = tx.taxi_detail(tx.taxi_ingest(trips), tx.zone_dim(_zones(spark).where("Zone <> 'B2'")))
    res = qa.rule_results(detail)
    rows = {(r["rule_name"], r["rule_target"]): r for r in res.collect()}
    assert rows[("non_negative", "trip_distance")]["failed_count"] == 1
    assert rows[("non_negative", "trip_distance")]["check_status"] == "failed"
    assert rows[("non_negative", "trip_distance")]["failed_rate"] == 0.5
    assert rows[("fk_exists", "PULocationID,DOLocationID")]["check_status"] == "passed"
    plan = res._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    trip_scans = [line for line in plan.splitlines() if "Scan ExistingRDD" in line and "VendorID" in line]
    assert len(trip_scans) == 1  # the trips are read once for all three rules


def test_row_count_fluctuation(spark):
    rows = [(dt.date(2025, 1, 1),)] * 2 + [(dt.date(2025, 1, 3),)] * 3 + [(dt.date(2025, 1, 4),)] * 1
    got = qa.row_count_fluctuation(spark.createDataFrame(rows, "biz_date date"), 0.5).orderBy("biz_date").collect()
    assert [(r["cnt"], r["prev_cnt"], r["change_ratio"], r["check_status"]) for r in got] == [
        (2, None, None, "passed"), (3, 2, 0.5, "passed"), (1, 3, 0.6667, "failed")]


def test_impossible_backfill_date_is_rejected_before_writing(spark, tmp_path):
    trips = _trips(spark, [])
    with pytest.raises(ValueError):
        warehouse.build_taxi_tables(spark, trips, _zones(spark), str(tmp_path / "w"), "2025-02-30")
    assert not (tmp_path / "w").exists()


def test_backfill_leaves_other_dates_untouched_and_rerun_is_stable(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    trips, zones = read_table(spark, folder, "taxi_trips"), read_table(spark, folder, "taxi_zones")
    loc = str(tmp_path / "w")
    full = {r["table_name"]: r["cnt"] for r in warehouse.build_taxi_tables(spark, trips, zones, loc).collect()}
    before = warehouse.Tables(spark, loc, warehouse.TAXI_TABLES).read("dwd_taxi_trip_detail").where("biz_date <> DATE'2025-01-15'")
    before_rows = sorted(map(tuple, before.collect()))
    counts = {r["table_name"]: r["cnt"] for r in warehouse.build_taxi_tables(spark, trips, zones, loc, "2025-01-15").collect()}
    again = {r["table_name"]: r["cnt"] for r in warehouse.build_taxi_tables(spark, trips, zones, loc, "2025-01-15").collect()}
    assert counts == again and len(counts) == 10
    after = warehouse.Tables(spark, loc, warehouse.TAXI_TABLES).read("dwd_taxi_trip_detail").where("biz_date <> DATE'2025-01-15'")
    assert sorted(map(tuple, after.collect())) == before_rows
    rerun = {r["table_name"]: r["cnt"] for r in warehouse.build_taxi_tables(spark, trips, zones, loc).collect()}
    assert rerun == full


def test_build_tables_from_the_daily_rollup_equal_the_direct_transforms(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    trips, zones = read_table(spark, folder, "taxi_trips"), read_table(spark, folder, "taxi_zones")
    loc = str(tmp_path / "w")
    warehouse.build_taxi_tables(spark, trips, zones, loc).collect()
    t = warehouse.Tables(spark, loc, warehouse.TAXI_TABLES)
    detail = tx.taxi_detail(tx.taxi_ingest(trips), tx.zone_dim(zones))
    for table, direct in [
        ("dws_taxi_day_stat", tx.taxi_day_stat(detail)),
        ("ads_taxi_quality_overview", qa.quality_overview(detail)),
        ("ads_taxi_quality_rule_result", qa.rule_results(detail)),
    ]:
        built = t.read(table)
        assert sorted(map(tuple, built.collect())) == sorted(map(tuple, direct.select(*built.columns).collect())), table
