"""Readers, writers and catalog registration on small files the tests write themselves.

File contents (carriers, zones, events) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tripyard.plans import flights as fl
from tripyard.plans import quality as qa
from tripyard.sources.files import read_event_log, read_lookup_csv, read_raw_csv
from tripyard.sources.tables import (
    insert_partitions,
    overwrite_partitions,
    read_back,
    register_tables,
    table_row_counts,
    upsert_by_key,
)


def test_raw_csv_keeps_text_and_empty_fields(spark, tmp_path):
    path = tmp_path / "airlines.csv"
    path.write_text('IATA_CODE,AIRLINE\nAA,"Alpha, Inc."\nBB,""\n,Blank\nCC,"Say ""hi"""\nDD\n')
    rows = read_raw_csv(spark, str(path), fl.RAW_AIRLINE_COLUMNS).collect()
    assert [tuple(r) for r in rows] == [("AA", "Alpha, Inc."), ("BB", ""), ("", "Blank"), ("CC", 'Say "hi"'), ("DD", "")]


def test_lookup_csv_infers_types(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('"LocationID","Borough","Zone","service_zone"\n1,"EWR","Newark Airport","EWR"\n2,"Queens","Jamaica Bay","Boro Zone"\n')
    df = read_lookup_csv(spark, str(path))
    assert dict(df.dtypes)["LocationID"] == "int" and df.count() == 2


def test_event_log_is_strict(spark, tmp_path):
    good = tmp_path / "good.jsonl"
    good.write_text('{"trip_id":"a","event_time":"2024-05-18 00:00:01"}\n\n{"trip_id":"b","event_time":"2024-05-18 00:00:02"}\n')
    assert read_event_log(spark, str(good), "trip_id string, event_time string").count() == 2
    bad = tmp_path / "bad.jsonl"
    bad.write_text('{"trip_id":"a","event_time":"2024/05/18 00:00:01"}\n')
    with pytest.raises(Exception):
        read_event_log(spark, str(bad), "trip_id string, event_time string").collect()


def test_partition_overwrite_replaces_only_present_dates(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "2015-01-01"), (2, "2015-01-02"), (3, None)], "v int, flight_date string")
    overwrite_partitions(first, path, "flight_date")
    overwrite_partitions(spark.createDataFrame([(9, "2015-01-02")], "v int, flight_date string"), path, "flight_date")
    got = sorted((r["v"], r["flight_date"]) for r in read_back(spark, path, "v int, flight_date string").collect())
    assert got == [(1, "2015-01-01"), (3, None), (9, "2015-01-02")]


def test_upsert_keeps_the_last_row_per_key(spark):
    current = spark.createDataFrame([("a", 1, 10), ("b", 1, 20)], "k string, seq int, v int")
    changes = spark.createDataFrame([("a", 3, 11), ("a", 2, 12), ("c", 1, 30), (None, 9, 99)], "k string, seq int, v int")
    got = sorted(tuple(r) for r in upsert_by_key(current, changes, ["k"], ["seq"]).collect())
    assert got == [("a", 3, 11), ("b", 1, 20), ("c", 1, 30)]


def test_register_tables_and_row_counts(spark, tmp_path):
    loc = str(tmp_path / "db")
    names = register_tables(spark, "tripyard_test_db", loc, {"t1": ("a int", None), "t2": ("a int, d string", "d")})
    assert names == ["t1", "t2"]
    counts = table_row_counts({"t1": spark.range(3), "empty": spark.range(0)}).collect()
    assert [(r["table_name"], r["cnt"]) for r in counts] == [("t1", 3), ("empty", 0)]


def test_catalog_tables_know_the_partitions_written(spark, tmp_path):
    specs = {"dated": ("v int, day date", "day")}
    rows = lambda *pairs: spark.createDataFrame([(dt.date(2025, 1, d), v) for d, v in pairs], "day date, v int")
    overwrite_partitions(rows((1, 1)), f"{tmp_path}/db/dated", "day")  # there before the table is
    register_tables(spark, "tripyard_dated_db", f"{tmp_path}/db", specs)
    insert_partitions(rows((2, 2), (3, 3)), "tripyard_dated_db", "dated")
    insert_partitions(rows((3, 4), (4, 5)), "tripyard_dated_db", "dated")
    table = spark.table("tripyard_dated_db.dated")
    assert sorted((r.day.day, r.v) for r in table.collect()) == [(1, 1), (2, 2), (3, 4), (4, 5)]
    assert sorted(map(tuple, read_back(spark, f"{tmp_path}/db/dated", specs["dated"][0]).collect())) == sorted(map(tuple, table.collect()))
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_fk_check_flags_each_row_once(spark):
    facts = spark.createDataFrame([(1, 2), (1, 9), (None, 2), (9, 9)], "pu long, do long")
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    got = sorted((r["pu"] or 0, r["do"], r["ok"]) for r in qa.check_fk_exists(facts, ["pu", "do"], dim, "id", "ok").collect())
    assert got == [(0, 2, 0), (1, 2, 1), (1, 9, 0), (9, 9, 0)]


def test_run_history_appends(spark):
    res = spark.createDataFrame([(dt.date(2025, 1, 1), "failed"), (dt.date(2025, 1, 1), "passed")], "biz_date date, check_status string")
    hist = qa.tag_run(res, "r1", "2025-02-01 02:00:00").unionByName(qa.tag_run(res, "r2", "2025-02-02 02:00:00"))
    got = [tuple(r) for r in qa.newest_runs(hist).collect()]
    assert [g[0] for g in got] == ["r2", "r1"] and got[0][2:] == (2, 1)
