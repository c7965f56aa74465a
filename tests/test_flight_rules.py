"""Flight transforms on small hand-built rows, including dirty ones.

Carrier codes, names, airports and flight values here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tripyard.functions.numeric import lenient_int, rounded_ratio_decimal
from tripyard.plans import flights as fl


def _raw(spark, rows):
    """Raw flight text rows; unspecified fields are empty text."""
    full = []
    for r in rows:
        rec = {c: "" for c in fl.RAW_FLIGHT_COLUMNS}
        rec.update({"year": "2015", "month": "1", "day": "5", "airline": "AA", "origin_airport": "JFK", "destination_airport": "LAX"})
        rec.update(r)
        full.append(tuple(rec[c] for c in fl.RAW_FLIGHT_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in fl.RAW_FLIGHT_COLUMNS))


def test_lenient_int(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.0",), ("-3.7",), ("",), ("NA",), ("NaN",), (None,), ("99999999999",)], "s string")
    got = [r[0] for r in df.select(lenient_int(F.col("s"))).collect()]
    assert got == [12, 12, -3, None, None, None, None, None]


def test_rounding_is_half_away_from_zero_and_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (2, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio_decimal("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01"), Decimal("0.67"), None]


def test_detail_derivations(spark):
    raw = _raw(spark, [
        {"scheduled_departure": "930", "distance": "499", "departure_delay": "1", "arrival_delay": " 0 "},
        {"scheduled_departure": "2400", "distance": "500", "departure_delay": "NA", "arrival_delay": "15.0"},
        {"scheduled_departure": "", "distance": "1500", "day": "30", "month": "2"},
        {"scheduled_departure": None, "distance": "", "day": ""},
        {"airline": None},
        {"origin_airport": ""},
    ])
    rows = fl.flight_detail(raw).orderBy("distance").collect()
    assert len(rows) == 5  # the row without an airline is dropped; empty text passes
    by_dist = {r["distance"]: r for r in rows}
    assert by_dist[499]["scheduled_departure_hour"] == 9 and by_dist[499]["distance_level"] == "short"
    assert by_dist[499]["is_departure_delayed"] == 1 and by_dist[499]["is_arrival_delayed"] == 0
    assert by_dist[500]["scheduled_departure_hour"] == 0 and by_dist[500]["distance_level"] == "medium"
    assert by_dist[500]["departure_delay"] is None and by_dist[500]["arrival_delay"] == 15
    assert by_dist[1500]["scheduled_departure_hour"] == 0 and by_dist[1500]["flight_date"] is None
    unknown = [r for r in rows if r["distance"] is None]
    assert {r["distance_level"] for r in unknown} == {"unknown"}
    assert {r["scheduled_departure_hour"] for r in unknown} == {None, 0}
    assert {r["route_code"] for r in rows} == {"JFK-LAX", "-LAX"}


def test_airline_stat_copies_per_repeated_code_and_rates_over_valid(spark):
    raw = _raw(spark, [
        {"arrival_delay": "20", "cancelled": "0", "diverted": "0"},
        {"arrival_delay": "-5", "cancelled": "0", "diverted": "0"},
        {"arrival_delay": "30", "cancelled": "1", "diverted": "0"},
        {"airline": "ZZ", "cancelled": "0", "diverted": "0"},
    ])
    airlines = spark.createDataFrame([("AA", "Alpha"), ("AA", "ALPHA"), ("", "blank"), (None, "none")], "iata_code string, airline_name string")
    stat = fl.airline_day_stat(fl.flight_detail(raw), fl.airline_dim(airlines))
    rows = {(r["airline_code"], r["airline_name"]): r for r in stat.collect()}
    assert set(rows) == {("AA", "Alpha"), ("AA", "ALPHA"), ("ZZ", None)}
    aa = rows[("AA", "Alpha")]
    assert aa["flight_cnt"] == 3 and aa["valid_flight_cnt"] == 2 and aa["cancelled_cnt"] == 1
    assert aa["arrival_delay_cnt"] == 2  # the cancelled flight's delay still counts
    assert aa["arrival_delay_rate"] == Decimal("1.0000")  # 2 / 2 valid
    assert aa["avg_arrival_delay_min"] == Decimal("15.00")
    assert aa["cancel_rate"] == Decimal("0.3333")


def test_rank_is_gapless_and_bounded(spark):
    rows = [(f"C{i:02d}", f"n{i}", 10, 10, i, None, Decimal(i) / 10, "2015-01-05") for i in range(15)]
    stat = spark.createDataFrame(rows, "airline_code string, airline_name string, flight_cnt long, valid_flight_cnt long, arrival_delay_cnt long, avg_arrival_delay_min decimal(16,2), arrival_delay_rate decimal(16,4), flight_date string")
    ranked = fl.airline_delay_rank(stat).orderBy("rank_no").collect()
    assert [r["rank_no"] for r in ranked] == list(range(1, 11))
    assert ranked[0]["airline_code"] == "C14"


def test_reject_report_counts_every_reason(spark):
    raw = _raw(spark, [{"year": None}, {"day": "31", "month": "2"}, {"airline": "9K"}, {"origin_airport": "ZZZ"}, {}])
    airlines = spark.createDataFrame([("AA", "Alpha")], "iata_code string, airline_name string")
    airports = spark.createDataFrame([("JFK", "x", "y", "z", "US", "1", "2")], ", ".join(f"{c} string" for c in fl.RAW_AIRPORT_COLUMNS))
    got = {r["reason"]: r["row_cnt"] for r in fl.flight_reject_report(raw, airlines, airports).collect()}
    assert got == {"missing_key": 1, "bad_date": 1, "unknown_airline": 1, "unknown_origin": 1}
