"""Answers from stored summaries against the rows themselves."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tripyard.jobs import bikes, flights
from tripyard.plans import bikes as bk


def test_delay_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    delays = defaultdict(list)
    for r in flights.flight_detail(spark, folder).where("flight_date IS NOT NULL AND arrival_delay IS NOT NULL").select("airline_code", "flight_date", "arrival_delay").collect():
        for period in (r[1], r[1][:7]):
            delays[r[0], period].append(r[2])
    got = {(r[0], r[1]): tuple(r)[2:] for r in flights.flight_delay_quantiles(spark, folder).collect()}
    assert {k: len(v) for k, v in delays.items()} == {k: v[0] for k, v in got.items()}
    for key, (n, *found) in got.items():
        for p, value in zip((0.5, 0.9), found):
            below, upto = sum(d < value for d in delays[key]), sum(d <= value for d in delays[key])
            assert value in delays[key] and below <= (p + 0.02) * n and upto >= (p - 0.02) * n, (key, p)
        assert found[0] <= found[1]


def within(got, want, base):
    return abs(got - want) <= max(1, 0.05 * base)


def check_riders(events, rows):
    seen = defaultdict(set)
    for time, user in events:
        seen[time.replace(minute=0, second=0, microsecond=0)] |= {user} - {None}
    assert {r["hour_start"] for r in rows} == set(seen)
    for r in rows:
        hour = r["hour_start"]
        back = lambda first, last: set().union(*[seen.get(hour - dt.timedelta(hours=h), set()) for h in range(first, last)])
        before = back(1, 25)
        assert within(r["rider_est"], len(seen[hour]), len(seen[hour])) and within(r["day_est"], len(back(0, 24)), len(back(0, 24)))
        assert within(r["returning_est"], len(seen[hour] & before), len(seen[hour] | before))


def test_returning_riders(spark, data_root):
    for folder in ("sf0.01", "odd"):
        events = bikes.bike_event_decode(spark, f"{data_root}/{folder}").where("rt IS NOT NULL").select("rt", "user_id").collect()
        check_riders(events, bikes.bike_returning_riders(spark, f"{data_root}/{folder}").collect())


def test_riders_across_gaps_and_without_a_name(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, 59, 59)
    events = [(at(1, 3), "a"), (at(1, 3), ""), (at(2, 3), "a"), (at(2, 3), ""), (at(2, 4), "a"), (at(3, 5), "a"), (at(3, 5), None), (at(9, 0), None)]
    rows = bk.returning_riders(bk.riders_by_minute(spark.createDataFrame(events, "rt timestamp, user_id string"))).collect()
    check_riders(events, rows)
    assert [tuple(r)[1:] for r in sorted(rows)] == [(2, 2, 0), (2, 2, 2), (1, 2, 1), (1, 1, 0), (0, 0, 0)]
