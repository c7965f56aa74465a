"""Flight connections against a comparison of every arriving with every departing leg."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tripyard.jobs import flights
from tripyard.plans import flights as fl


def minute(clock):
    return clock // 100 * 60 + clock % 100 if clock is not None and 0 <= clock <= 2400 and clock % 100 < 60 else None


def brute_force(legs):
    counts = Counter()
    timed = []
    for leg in legs:
        out, back = minute(leg["scheduled_departure"]), minute(leg["scheduled_arrival"])
        if leg["flight_date"] is None or out is None:
            continue
        day = dt.date.fromisoformat(leg["flight_date"]).toordinal() * 1440
        timed.append((leg, day + out, None if back is None else day + back + 1440 * (out - back > 180)))
    at = {}
    for leg, _, landing in timed:
        if landing is not None:
            at.setdefault((leg["airline_code"], leg["destination_airport"]), []).append((leg, landing))
    for leg, leaving, _ in timed:
        for other, landing in at.get((leg["airline_code"], leg["origin_airport"]), []):
            if not 30 <= leaving - landing <= 120 or other["origin_airport"] == leg["destination_airport"]:
                continue
            key = leg["flight_date"], leg["airline_code"], leg["origin_airport"]
            counts[(*key, 0)] += 1
            if 1 in (other["is_cancelled"], other["is_diverted"], leg["is_cancelled"]):
                counts[(*key, 1)] += 1
            elif None not in (other["arrival_delay"], leg["departure_delay"]) and leaving + leg["departure_delay"] - landing - other["arrival_delay"] < 30:
                counts[(*key, 2)] += 1
    return {k[:3]: tuple(counts[(*k[:3], i)] for i in range(3)) for k in counts}


def test_connections_of_the_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        legs = fl.flight_detail(spark.read.parquet(f"{data_root}/{folder}/flights.parquet")).collect()
        got = {tuple(r)[:3]: tuple(r)[3:] for r in flights.flight_missed_connections(spark, f"{data_root}/{folder}").collect()}
        assert got == brute_force(legs) and sum(v[2] for v in got.values()) > 0


def test_connections_past_midnight_and_at_the_limits(spark):
    keys = ["airline_code", "origin_airport", "destination_airport", "flight_date", "scheduled_departure", "scheduled_arrival", "departure_delay", "arrival_delay", "is_cancelled", "is_diverted"]
    legs = [
        ("X", "A", "B", "2015-01-31", 2100, 2350, 0, 5, 0, 0), ("X", "A", "B", "2015-01-31", 2200, 10, 0, -5, 0, 0), ("X", "A", "B", "2015-01-31", 2130, 2400, 0, None, 0, 1),
        ("X", "B", "C", "2015-02-01", 20, 200, 0, 0, 0, 0), ("X", "B", "C", "2015-02-01", 20, 200, 0, 0, 0, 0), ("X", "B", "D", "2015-02-01", 200, 300, None, 0, None, 0),
        ("X", "B", "A", "2015-02-01", 40, 300, 0, 0, 0, 0), ("Y", "B", "C", "2015-02-01", 40, 300, 0, 0, 0, 0), ("X", "B", "C", "2015-02-01", 60, 300, 0, 0, 1, 0),
        ("X", "B", "C", "2015-02-01", 75, 275, 0, 0, 0, 0), ("X", "B", "C", None, 40, 300, 0, 0, 0, 0), ("X", "B", "C", "2015-01-31", 2400, 1, -3, 0, 0, 0),
    ]
    kinds = ", ".join(f"{k} {'string' if k in keys[:4] else 'int'}" for k in keys)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in fl.missed_connections(spark.createDataFrame(legs, kinds)).collect()}
    want = brute_force([dict(zip(keys, leg)) for leg in legs])
    assert got == want == {("2015-02-01", "X", "B"): (4, 1, 2)}


def test_repeated_legs_count_each_time_and_departures_are_shuffled_once(spark):
    keys = ["airline_code", "origin_airport", "destination_airport", "flight_date", "scheduled_departure", "scheduled_arrival", "departure_delay", "arrival_delay", "is_cancelled", "is_diverted"]
    inbound, outbound = ("X", "A", "B", "2015-01-31", 900, 1000, 0, 5, 0, 0), ("X", "B", "C", "2015-01-31", 0, 100, 0, 0, 0, 0)
    legs = [inbound] * 3 + [outbound[:4] + (clock, *outbound[5:]) for clock in (1029, 1030, 1030, 1034, 1159, 1200, 1201)]
    unknown = [(None, *outbound[1:]), ("X", None, *outbound[2:4], 1030, *outbound[5:]), ("X", "B", None, "2015-01-31", 1030, *outbound[5:]), (None, *inbound[1:]), ("X", None, *inbound[2:])]
    kinds = ", ".join(f"{k} {'string' if k in keys[:4] else 'int'}" for k in keys)
    found = fl.missed_connections(spark.createDataFrame(legs + unknown, kinds))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert got == brute_force([dict(zip(keys, leg)) for leg in legs]) == {("2015-01-31", "X", "B"): (15, 0, 9)}
    plan = fl.missed_connections(spark.createDataFrame(legs, kinds))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 4  # arrivals to be counted, both sides of the join, the result
