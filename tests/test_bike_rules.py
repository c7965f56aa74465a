"""Bike decoding, keyed detail, windows and arrival-order checks on hand-built messages.

All message bodies, trip ids and rider ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from tripyard.plans import bikes as bk

BASE = dt.datetime(2024, 5, 18, 0, 0, 0)


def _body(trip, user="U1", t="2024-05-18 00:00:10", dur=300, **extra):
    rec = {"trip_id": trip, "company_id": "C01", "user_id": user, "start_time": t, "end_time": t, "event_time": t,
           "start_lng": 120.1, "start_lat": 30.2, "end_lng": 120.3, "end_lat": 30.4, "ride_duration_sec": dur,
           "start_grid": "G1", "end_grid": "G2", "coord_sys": "WGS84", "event_date": t[:10]}
    rec.update(extra)
    return json.dumps(rec)


def _messages(spark, bodies):
    rows = [(i, i % 3, BASE + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, bk.MESSAGE_SCHEMA)


def test_decode_skips_non_objects_and_nulls_wrong_types(spark):
    bodies = [
        _body("a"), None, "", "not json", "{'trip_id': 'x'}", "[1,2]", "{}", '{"trip_id":"t","user_id"',
        _body("b", dur="oops"), _body("c", dur="300"), _body("d", ops_note="extra text ü"), _body("e", user=""),
        _body("f", event_time="2024/05/18 00:00:10"),
    ]
    rows = {r["msg_offset"]: r for r in bk.decode_events(_messages(spark, bodies)).collect()}
    assert sorted(rows) == [0, 6, 8, 9, 10, 11, 12]
    assert rows[6]["trip_id"] is None and rows[6]["rt"] is None
    assert rows[8]["ride_duration_sec"] is None and rows[9]["ride_duration_sec"] is None
    assert rows[10]["trip_id"] == "d" and rows[11]["user_id"] == ""
    assert rows[12]["rt"] is None and rows[0]["rt"] == dt.datetime(2024, 5, 18, 0, 0, 10)


def test_quarantine_reasons(spark):
    bodies = [_body("a"), None, "[1,2]", "{}", _body("b", event_time=None), _body("c", dur="oops"), _body("d", dur=1.5)]
    got = {r["msg_offset"]: r["reason"] for r in bk.quarantine(_messages(spark, bodies)).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "bad_event_time", 4: "bad_event_time", 5: "bad_duration", 6: "bad_duration"}


def test_trip_detail_last_arrival_wins(spark):
    bodies = [_body("a", dur=100), _body("a", dur=100), _body("b"), _body("a", dur=250), _body(None)]
    detail = {r["trip_id"]: r for r in bk.trip_detail(bk.decode_events(_messages(spark, bodies))).collect()}
    assert set(detail) == {"a", "b"}
    assert detail["a"]["ride_duration_sec"] == 250
    assert detail["a"]["event_date"] == dt.date(2024, 5, 18)


def test_minute_windows_riders_and_durations(spark):
    bodies = [
        _body("a", user="U1", t="2024-05-18 00:00:59", dur=100),
        _body("b", user="U1", t="2024-05-18 00:00:30", dur=200),
        _body("c", user=None, t="2024-05-18 00:00:01", dur="x"),
        _body("d", user="U2", t="2024-05-18 00:01:00", dur=60),
    ]
    rows = bk.trip_counts(bk.decode_events(_messages(spark, bodies))).orderBy("window_start").collect()
    assert [(r["window_start"].minute, r["trip_cnt"], r["uv"], r["avg_duration_sec"]) for r in rows] == [(0, 3, 1, 150.0), (1, 1, 1, 60.0)]


def test_end_heat_is_windowed_on_event_time(spark):
    bodies = [_body("a", t="2024-05-18 00:04:00", end_time="2024-05-18 00:20:00", end_lng=120.0, end_lat=30.0),
              _body("b", t="2024-05-18 00:03:00", end_lng=121.0, end_lat=31.0, end_grid="")]
    rows = bk.grid_heat(bk.decode_events(_messages(spark, bodies)), "end").collect()
    by_grid = {r["end_grid"]: r for r in rows}
    assert set(by_grid) == {"G2", ""}
    assert by_grid["G2"]["window_start"] == dt.datetime(2024, 5, 18, 0, 0) and by_grid["G2"]["center_lng"] == 120.0


def test_approximate_riders_stay_within_bounds(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.01/bike_messages.parquet")
    decoded = bk.decode_events(msgs)
    exact = bk.trip_counts(decoded).select("window_start", "trip_cnt", "uv")
    approx = bk.trip_counts_approx(decoded).select("window_start", F.col("trip_cnt").alias("n2"), "uv_est")
    joined = exact.join(approx, "window_start", "full_outer").collect()
    assert joined and all(r["trip_cnt"] == r["n2"] for r in joined)
    assert all(abs(r["uv_est"] - r["uv"]) <= max(1.0, 0.1 * r["uv"]) for r in joined)


def test_late_events_match_a_direct_scan(spark):
    times = ["00:01:00", "00:02:00", "00:01:31", "00:01:30", "00:05:00", "00:04:30", "00:04:29", "00:00:00"]
    bodies = [_body(f"t{i}", t=f"2024-05-18 {t}") for i, t in enumerate(times)]
    msgs = _messages(spark, bodies)
    got = {r["msg_offset"]: r["behind_sec"] for r in bk.late_events(bk.decode_events(msgs), 30).collect()}
    expected, top = {}, None
    for i, t in enumerate(times):
        rt = dt.datetime.fromisoformat(f"2024-05-18 {t}")
        if top is not None and rt <= top - dt.timedelta(seconds=30):
            expected[i] = (top - rt).total_seconds()
        top = rt if top is None else max(top, rt)
    assert got == expected


def test_late_events_across_many_ranges(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.01/bike_messages.parquet")
    decoded = bk.decode_events(msgs)
    rows = decoded.where("rt is not null").select("msg_offset", "received_at", "rt").orderBy("received_at", "msg_offset").collect()
    expected, top = set(), None
    for r in rows:
        if top is not None and r["rt"] <= top - dt.timedelta(seconds=30):
            expected.add(r["msg_offset"])
        top = r["rt"] if top is None else max(top, r["rt"])
    got = {r["msg_offset"] for r in bk.late_events(decoded, 30).collect()}
    assert got == expected and expected


def test_replay_order_numbering(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/odd/bike_messages.parquet")
    decoded = bk.decode_events(msgs)
    got = [(r["seq"], r["msg_offset"]) for r in bk.earliest_events(decoded).orderBy("seq").collect()]
    rows = decoded.where("rt is not null").select("msg_offset", "trip_id", "rt").collect()
    order = sorted(rows, key=lambda r: (r["rt"], r["trip_id"] is not None, r["trip_id"] or "", r["msg_offset"]))
    assert got == [(i + 1, r["msg_offset"]) for i, r in enumerate(order)]
    first = [(r["seq"], r["msg_offset"]) for r in bk.earliest_events(decoded, 5).orderBy("seq").collect()]
    assert first == got[:5]
    big = bk.earliest_events(decoded, 10**9).count()
    assert big == len(got)


def test_rebase_matches_a_direct_computation(spark):
    bodies = [_body("a", t="2024-05-18 00:00:00", dur=60), _body("b", t="2024-05-18 00:00:01", dur=5), _body("c", t="2024-05-18 01:00:00", dur=10)]
    got = {r["msg_offset"]: r for r in bk.rebase_events(bk.decode_events(_messages(spark, bodies)), "2030-01-01 00:00:00", 60, 1).collect()}
    anchor = dt.datetime(2030, 1, 1)
    for off, (trip, sec, dur) in enumerate([("a", 0, 60), ("b", 1, 5), ("c", 3600, 10)]):
        t = anchor + dt.timedelta(seconds=sec) / 60
        assert got[off]["trip_id"] == hashlib.md5(f"{trip}|1|{t.isoformat()}".encode()).hexdigest()
        assert got[off]["start_time"] == t.strftime("%Y-%m-%d %H:%M:%S")
        assert got[off]["end_time"] == (t + dt.timedelta(seconds=dur)).strftime("%Y-%m-%d %H:%M:%S")


def test_republish_round_trips(spark):
    bodies = [_body("a", user=None, ops_note="dropped"), "{}"]
    out = {r["msg_offset"]: json.loads(r["value"]) for r in bk.republish(bk.decode_events(_messages(spark, bodies))).collect()}
    assert list(out[0]) == bk.EVENT_NAMES and out[0]["user_id"] is None and out[0]["ride_duration_sec"] == 300
    assert all(v is None for v in out[1].values()) and len(out[1]) == 15
