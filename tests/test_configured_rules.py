"""Configured quality rules against plain loops over the rows."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from tripyard.functions.numeric import lenient_int
from tripyard.jobs import taxi


def test_rules_and_their_history(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    trips = read("taxi_trips").withColumn("day", F.to_date("tpep_pickup_datetime")).collect()
    flights = read("flights").withColumn("miles", lenient_int("distance")).collect()
    keys = lambda table, key: {r[key] for r in read(table).collect()} - {None, ""}
    zones, carriers, airports = keys("taxi_zones", "LocationID"), keys("airlines", "iata_code"), keys("airports", "iata_code")
    days = sorted(Counter(r["day"] for r in trips if r["day"]).items())
    jumps = sum(2 * abs(n - before) > before for (_, before), (_, n) in zip(days, days[1:]))
    bad = lambda x: x is None or not x >= 0
    want = {
        ("not_null", "taxi_trips", "PULocationID,DOLocationID"): (sum(r["PULocationID"] is None or r["DOLocationID"] is None for r in trips), len(trips)),
        ("not_null", "flights", "tail_number"): (sum(r["tail_number"] is None for r in flights), len(flights)),
        ("non_negative", "taxi_trips", "fare_amount,total_amount"): (sum(bad(r["fare_amount"]) or bad(r["total_amount"]) for r in trips), len(trips)),
        ("non_negative", "flights", "distance"): (sum(bad(r["miles"]) for r in flights), len(flights)),
        ("fk_exists", "taxi_trips", "PULocationID,DOLocationID"): (sum(r["PULocationID"] not in zones or r["DOLocationID"] not in zones for r in trips), len(trips)),
        ("fk_exists", "flights", "airline"): (sum(r["airline"] not in carriers for r in flights), len(flights)),
        ("fk_exists", "flights", "origin_airport"): (sum(r["origin_airport"] not in airports for r in flights), len(flights)),
        ("row_count_fluctuation", "taxi_trips", "tpep_pickup_datetime"): (jumps, len(days)),
    }
    for run in (1, 2):
        got = taxi.quality_rules_run(spark, folder, history=str(tmp_path / "history")).collect()
        assert {tuple(r)[:3]: (r["failed_count"], r["total_count"]) for r in got} == want and len(got) == len(want)
        for r in got:
            rate = Fraction(r["failed_count"], r["total_count"])
            assert r["check_status"] == ("failed" if r["failed_count"] else "passed") and abs(Fraction(r["failed_rate"]) - rate) <= Fraction(50001, 10**9)
        assert spark.read.parquet(str(tmp_path / "history")).count() == run * len(want)


def test_no_rows_fail_nothing(spark, data_root, tmp_path):
    rules = tmp_path / "rules.json"  # a rule list of one's own
    rules.write_text('[{"rule": "not_null", "table": "flights", "target": ["year", "month"]}]')
    spark.read.parquet(f"{data_root}/odd/flights.parquet").limit(0).write.parquet(str(tmp_path / "flights.parquet"))
    got = taxi.quality_rules_run(spark, str(tmp_path), str(rules)).collect()
    assert [tuple(r) for r in got] == [("not_null", "flights", "year,month", "passed", 0, 0, 0.0)]
