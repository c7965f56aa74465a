"""Silent grid cells in made-up streams: order of arrival, late trips, restarts, and a brute-force version."""

import datetime as dt
import json
import random

from tripyard.streaming import bikes as live
from tripyard.streaming.silences import read_silences, start_silence_alerts

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
HOURS = dt.timedelta(hours=1)


def deliver(spark, folder, number, events):
    """One file of messages; ``events`` are (hours after the start, cell)."""
    rows = [(number * 1000 + i, 0, T0, json.dumps({"event_time": (T0 + h * HOURS).strftime("%Y-%m-%d %H:%M:%S"), "start_grid": cell})) for i, (h, cell) in enumerate(events)]
    schema = "msg_offset long, topic_partition int, received_at timestamp, value string"
    spark.createDataFrame(rows, schema).select("msg_offset", "topic_partition", "received_at", "value").coalesce(1).write.mode("append").parquet(f"{folder}/in")


def run(spark, folder):
    start_silence_alerts(spark, live.file_messages(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/ck", available_now=True).awaitTermination()
    found = [(r.start_grid, r.last_start.replace(tzinfo=dt.timezone.utc), r.silent_from.replace(tzinfo=dt.timezone.utc)) for r in read_silences(spark, f"{folder}/out").collect()]
    assert all(to - last == 2 * HOURS for _, last, to in found)
    return sorted((cell, (last - T0) / HOURS) for cell, last, _ in found)


def test_a_silence_is_reported_once_without_another_trip(spark, tmp_path):
    folder = str(tmp_path)
    deliver(spark, folder, 0, [(0, "a"), (1, "a"), (0, "b"), (0.5, ""), (1, None)])
    assert run(spark, folder) == []
    deliver(spark, folder, 1, [(2.25, "a"), (2, "b")])  # b's second trip comes exactly two hours after its first
    assert run(spark, folder) == [("b", 0)]
    deliver(spark, folder, 2, [(4, None)])  # no trip of these cells, but time goes on
    assert run(spark, folder) == [("", 0.5), ("b", 0)]
    deliver(spark, folder, 3, [(1.5, "b"), (9, "c")])  # the first is late
    assert run(spark, folder) == [("", 0.5), ("a", 2.25), ("b", 0), ("b", 2)]
    assert run(spark, folder) == [("", 0.5), ("a", 2.25), ("b", 0), ("b", 2)]


def test_silences_equal_a_plain_version(spark, tmp_path):
    rng, folder = random.Random(5), str(tmp_path)
    events = [(rng.randrange(0, 60 * 60) / 60, rng.choice("aaaaaabcdefgh")) for _ in range(250)]
    events += events[:20]  # sent again
    for number in range(3):  # what comes in one file is in no order
        part = [e for e in events if number * 20 <= e[0] < number * 20 + 20]
        rng.shuffle(part)
        deliver(spark, folder, number, part)
        got = run(spark, folder)
    deliver(spark, folder, 3, [(100, None)])
    got = run(spark, folder)
    times = {cell: sorted({h for h, c in events if c == cell}) for _, cell in events}
    want = sorted((cell, h) for cell, hs in times.items() for h, after in zip(hs, [*hs[1:], 1000]) if round((after - h) * 60) >= 120)
    assert [(c, round(h * 60)) for c, h in got] == [(c, round(h * 60)) for c, h in want] != []
