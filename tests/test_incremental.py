"""Loads and summaries that grow with new files and deliveries, and the comparison of two builds."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from tripyard.jobs.deliveries import add_deliveries, delivery_history, delivery_parts
from tripyard.jobs.warehouse import TAXI_TABLES, Tables, build_taxi_tables, taxi_build_differences
from tripyard.operators import differences
from tripyard.operators.differences import compared_dates, differing_dates, row_differences
from tripyard.plans import taxi as tx
from tripyard.sources.tables import read_back
from tripyard.streaming.taxi import take_trip_files

from .conftest import normalized


def raw(spark, data_root, folder="odd"):
    return [spark.read.parquet(f"{data_root}/{folder}/{n}.parquet") for n in ("taxi_trips", "taxi_zones")]


def test_each_file_is_taken_once(spark, data_root, tmp_path):
    trips, zones = raw(spark, data_root)
    trips = trips.where("tpep_pickup_datetime IS NULL OR day(tpep_pickup_datetime) < 9").cache()
    parts = [trips.where(F.coalesce(F.pmod(F.hash("PULocationID", "total_amount"), F.lit(3)), F.lit(0)) == k) for k in range(3)]
    args = f"{tmp_path}/landing", zones, f"{tmp_path}/tables", f"{tmp_path}/taken"
    for k, part in enumerate(parts):  # every date comes in three files, the third being late
        part.coalesce(1).write.parquet(f"{tmp_path}/landing/{k}")
        days = {r[0] for r in part.select(F.to_date("tpep_pickup_datetime")).collect()}
        assert take_trip_files(spark, *args) == sorted(days - {None})
    build_taxi_tables(spark, trips, zones, f"{tmp_path}/full")
    assert taxi_build_differences(spark, f"{tmp_path}/full", f"{tmp_path}/tables").count() == 0
    detail = tmp_path / "tables" / "dwd_taxi_trip_detail"
    before = sorted(map(str, detail.rglob("*.parquet")))
    assert take_trip_files(spark, *args) == [] and sorted(map(str, detail.rglob("*.parquet"))) == before


def test_deliveries_add_up_to_a_full_load(spark, data_root, tmp_path):
    trips, zones = raw(spark, data_root)
    detail = tx.taxi_detail(tx.taxi_ingest(trips), tx.zone_dim(zones)).withColumn("delivery_date", F.to_date("dropoff_time")).cache()
    days = sorted(r[0] for r in detail.select("delivery_date").distinct().collect())
    half = len(days) // 2
    runs = [days[:half], [days[half]], [days[half]], days[half + 1 :], [days[0]]]  # two of them come again
    for run in runs:
        add_deliveries(spark, detail.where(F.col("delivery_date").isin(run)), str(tmp_path))
    full = {"dws_taxi_day_stat": tx.taxi_day_stat, "dws_pickup_zone_day_stat": tx.pickup_zone_day_stat, "dws_pickup_hour_stat": tx.pickup_hour_stat}
    for name, summary in full.items():
        got = read_back(spark, f"{tmp_path}/{name}", TAXI_TABLES[name][0])
        assert normalized(map(tuple, got.collect())) == normalized(map(tuple, summary(detail).select(*got.columns).collect())) != []
    history = delivery_history(delivery_parts(spark, str(tmp_path))).collect()
    assert Counter({(r["delivery_date"], r["biz_date"]): r["new_trip_cnt"] for r in history}) == Counter((r[0], r[1]) for r in detail.select("delivery_date", "biz_date").collect())
    for r in history[::7]:
        so_far = detail.where((F.col("biz_date") == r["biz_date"]) & (F.col("delivery_date") <= r["delivery_date"]))
        want = tx.taxi_daily_overview(tx.taxi_day_stat(so_far)).select("trip_cnt", "valid_trip_cnt", "total_amount", "avg_amount", "abnormal_rate").first()
        assert tuple(r)[3:] == tuple(want)


def test_differences_count_repeated_rows(spark):
    nan, d = float("nan"), [None, *[dt.date(2025, 1, k) for k in range(1, 7)]]
    old = [(d[1], "a", 1.0), (d[1], "a", 1.0), (d[1], "a", 1.0), (d[2], None, nan), (d[2], "b", 0.0), (d[3], None, 2.0), (None, "x", 1.0), (d[4], "gone", 0.0), (d[6], "1", None)]
    new = [(d[1], "a", 1.0), (d[1], "c", 1.0), (d[2], "b", -0.0), (d[2], None, nan), (d[3], "2.0", None), (None, "y", 1.0), (d[5], "new", None), (d[6], "1", None)]
    frames = [spark.createDataFrame(rows, "day date, name string, x double") for rows in (old, new)]
    got = {r[0]: tuple(r)[1:] for r in row_differences(*frames, "day").collect()}
    assert got == {d[1]: (3, 2, 2, 1), d[3]: (1, 1, 1, 1), None: (1, 1, 1, 1), d[4]: (1, 0, 1, 0), d[5]: (0, 1, 0, 1)}
    assert differing_dates(frames[0], frames[0], "day").count() == 0


def test_rows_are_compared_by_hashes_not_by_shuffling_them_whole(spark):
    day = dt.date(2025, 1, 3)
    # Made up for the test: equal but for the column that is NULL.
    old, new = ([(day, "long text", None)] * 2, [(day, "long text", None), (day, None, "long text")])
    frames = [spark.createDataFrame(rows, "day date, a string, b string") for rows in (old, new)]
    found = row_differences(*frames, "day")
    assert [tuple(r) for r in found.collect()] == [(day, 2, 2, 1, 1)]
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any(re.search(r"\b[ab]#", key) for key in keys)


def test_suspected_dates_give_the_same_differences(spark):
    days = [None, *[dt.date(2025, 1, k) for k in range(1, 5)]]
    old = [(days[0], "x"), (days[1], "a"), (days[1], "a"), (days[2], None), (days[3], "gone")]
    new = [(days[0], "y"), (days[1], "a"), (days[2], None), (days[4], "new")]
    frames = [spark.createDataFrame(rows, "day date, name string") for rows in (old, new)]
    want = {(None, 1, 1, 1, 1), (days[1], 2, 1, 1, 0), (days[3], 1, 0, 1, 0), (days[4], 0, 1, 0, 1)}
    for suspected in ([], days[1:3], days):
        assert {tuple(r) for r in row_differences(*frames, "day", suspected).collect()} == want
        every = [tuple(r) for r in row_differences(*frames, "day", suspected, equal_dates=True).collect()]
        assert len(every) == 5 and set(every) == want | {(days[2], 1, 1, 0, 0)}


def test_dates_with_other_trip_counts_are_read_once(spark, tmp_path, monkeypatch):
    kept, more, changed = (dt.date(2025, 1, k) for k in range(1, 4))
    for build, extra in (("old", 0), ("new", 1)):
        tables = Tables(spark, f"{tmp_path}/{build}", TAXI_TABLES)
        rows = {
            "dws_taxi_day_stat": [{"biz_date": kept, "trip_cnt": 1}, {"biz_date": more, "trip_cnt": 1 + extra}, {"biz_date": changed, "trip_cnt": 1}],
            "dws_pickup_hour_stat": [{"biz_date": kept, "pickup_hour": 7}, {"biz_date": more, "pickup_hour": 7}, {"biz_date": changed, "pickup_hour": 7 + extra}],
        }
        for name, some in rows.items():
            tables.write(name, spark.createDataFrame(some, TAXI_TABLES[name][0]))
    digested = {}

    def watched(old, new, date_col):
        digested[tuple(old.columns)] = {r[0] for r in old.unionByName(new).select(date_col).collect()}
        return compared_dates(old, new, date_col)

    monkeypatch.setattr(differences, "compared_dates", watched)
    got = {tuple(r) for r in taxi_build_differences(spark, f"{tmp_path}/old", f"{tmp_path}/new").collect()}
    assert got == {("dws_taxi_day_stat", more, 1, 1, 1, 1), ("dws_pickup_hour_stat", changed, 1, 1, 1, 1)}
    hours = tables.read("dws_pickup_hour_stat").columns
    assert digested[tuple(hours)] == {kept, changed}
