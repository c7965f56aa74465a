"""The live bike job against the batch rebuild, with late rows and a restart from checkpoints."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tripyard.plans import bikes as bk
from tripyard.streaming import bikes as live

# A message with a far-future event time and no trip id: it only moves the
# watermark past every real window (made up for the tests).
MARKER = '{"event_time":"2100-01-01 00:00:00","start_grid":"","end_grid":""}'


def _chunk_files(spark, msgs, folder, chunks, start=0, stop=None, marker=True):
    """Write arrival-ordered chunks ``start..stop-1`` of ``msgs`` as files with increasing times."""
    b = msgs.agg(F.min(F.unix_micros("received_at")).alias("lo"), F.max(F.unix_micros("received_at")).alias("hi"), F.max("msg_offset").alias("top")).first()
    span = b["hi"] - b["lo"] + 1
    chunked = msgs.withColumn("_c", ((F.unix_micros("received_at") - F.lit(b["lo"])) * F.lit(chunks) / F.lit(span)).cast("int"))
    os.makedirs(f"{folder}/in", exist_ok=True)
    parts = list(range(start, stop if stop is not None else chunks))
    for i in parts:
        chunked.where(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(f"{folder}/stage/{i:04d}")
    if marker:
        spark.createDataFrame([(b["top"] + 1, 0, MARKER)], "msg_offset bigint, topic_partition int, value string").select(
            "msg_offset", "topic_partition", F.timestamp_micros(F.lit(b["hi"] + 1_000_000)).alias("received_at"), "value"
        ).coalesce(1).write.parquet(f"{folder}/stage/{chunks:04d}")
        parts.append(chunks)
    for i in parts:
        for f in glob.glob(f"{folder}/stage/{i:04d}/*.parquet"):
            name = f"{folder}/in/{i:04d}.parquet"
            os.link(f, name)
            os.utime(name, (1_000_000 + i, 1_000_000 + i))


def _run(spark, folder):
    streams = live.start_bike_streams(spark, live.file_messages(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/ck", available_now=True)
    streams.await_all()
    return streams


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _hourly(decoded):
    """Per hour of arrival: events, new trips, trips seen before, trips so far."""
    rows = decoded.where("trip_id is not null").select("trip_id", F.date_trunc("hour", "received_at").alias("hour")).collect()
    seen, out = set(), []
    for hour in sorted({r.hour for r in rows}):
        ids = [r.trip_id for r in rows if r.hour == hour]
        new = set(ids) - seen
        seen |= new
        out.append((hour, len(ids), len(new), len(set(ids)) - len(new), len(seen)))
    return out


def test_stream_matches_batch_and_survives_a_restart(spark, data_root, tmp_path):
    msgs = spark.read.parquet(f"{data_root}/sf0.001/bike_messages.parquet")
    decoded = bk.decode_events(msgs)

    once = str(tmp_path / "once")
    _chunk_files(spark, msgs, once, 6)
    streams = _run(spark, once)

    twice = str(tmp_path / "twice")
    _chunk_files(spark, msgs, twice, 6, 0, 3, marker=False)
    _run(spark, twice)
    _chunk_files(spark, msgs, twice, 6, 3, 6)
    _run(spark, twice)

    # Trip detail: no watermark, so it equals the batch detail exactly, also after a restart.
    batch_detail = _rows(bk.trip_detail(decoded))
    assert _rows(live.read_trip_detail(spark, f"{once}/out")) == batch_detail
    assert _rows(live.read_trip_detail(spark, f"{twice}/out")) == batch_detail
    # The job folds the detail as it runs; folding the rest, or a fold cut short, changes nothing a reader sees.
    for folder in (once, twice):
        assert glob.glob(f"{folder}/out/dwd_bike_trip_rt_snapshots/upto=*/trips/_SUCCESS")
        last = live.compact_trip_detail(spark, f"{folder}/out")
        os.makedirs(f"{folder}/out/dwd_bike_trip_rt_snapshots/upto={last + 1}-unfinished/trips")
        assert live.compact_trip_detail(spark, f"{folder}/out") == last
        assert _rows(live.read_trip_detail(spark, f"{folder}/out")) == batch_detail
        assert _rows(live.hourly_folds(spark, f"{folder}/out")) == _hourly(decoded)

    late = {r["msg_offset"] for r in bk.late_events(decoded).collect()}
    on_time = decoded.where(~F.col("msg_offset").isin(list(late)) if late else F.lit(True))
    for sink, full, lower in [
        ("ads_bike_trip_cnt_1m", bk.trip_counts(decoded), bk.trip_counts(on_time)),
        ("ads_bike_start_heat_5m", bk.grid_heat(decoded, "start"), bk.grid_heat(on_time, "start")),
        ("ads_bike_end_heat_5m", bk.grid_heat(decoded, "end"), bk.grid_heat(on_time, "end")),
    ]:
        key = [c for c in full.columns if c in ("window_start", "start_grid", "end_grid")]
        got_once = live.read_window_sink(spark, f"{once}/out", sink)
        got_twice = live.read_window_sink(spark, f"{twice}/out", sink)
        assert got_once.count() == got_once.select(*key).distinct().count()  # each window written once
        assert got_twice.count() == got_twice.select(*key).distinct().count()  # no double counting after restart
        hi = {tuple(r[k] for k in key): r for r in full.collect()}
        lo = {tuple(r[k] for k in key): r for r in lower.collect()}
        for r in got_once.collect() + got_twice.collect():
            k = tuple(r[c] for c in key)
            assert k in hi
            low = lo.get(k)
            assert (low["trip_cnt"] if low else 0) <= r["trip_cnt"] <= hi[k]["trip_cnt"]
            assert (low["uv"] if low else 0) <= r["uv"] <= hi[k]["uv"]
            if low is not None and low["trip_cnt"] == hi[k]["trip_cnt"]:
                assert tuple(r) == tuple(hi[k])  # windows without late events match exactly
        assert set(lo) <= {tuple(r[c] for c in key) for r in got_once.collect()}
    # What the windows lack is what the job reports as dropped, at least one row for every rider concerned.
    for sink, dropped in streams.late_rows_dropped().items():
        grid = {"ads_bike_start_heat_5m": "start_grid", "ads_bike_end_heat_5m": "end_grid"}.get(sink)
        events = decoded.where("rt is not null" + (f" and {grid} is not null" if grid else "")).count()
        missing = events - (live.read_window_sink(spark, f"{once}/out", sink).agg(F.sum("trip_cnt")).first()[0] or 0)
        assert (dropped > 0) == (missing > 0) and dropped <= missing


def test_state_has_a_part_for_each_core_not_for_each_shuffle_partition(spark, tmp_path):
    folder = str(tmp_path)
    body = '{"event_time":"2024-05-18 08:00:00","user_id":"u","start_grid":"g","start_lng":1.5,"start_lat":2.5}'  # made up for the test
    rows = spark.createDataFrame([(1, 0, body)], "msg_offset bigint, topic_partition int, value string")
    msgs = rows.select("msg_offset", "topic_partition", F.lit("2024-05-18 08:00:01").cast("timestamp").alias("received_at"), "value")
    key, sink = "spark.sql.shuffle.partitions", "ads_bike_start_heat_5m"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        _chunk_files(spark, msgs, folder, 1)
        streams = live.start_bike_streams(spark, live.file_messages(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/ck", [sink], available_now=True)
        streams.await_all()
        assert spark.conf.get(key) == "64"  # batch jobs keep their own number
    finally:
        spark.conf.set(key, before)
        spark.streams.removeListener(streams.drops)
    parts = {op["numShufflePartitions"] for op in streams.queries[sink].lastProgress["stateOperators"]}
    assert parts == {max(8, spark.sparkContext.defaultParallelism)}
    assert [r["trip_cnt"] for r in live.read_window_sink(spark, f"{folder}/out", sink).collect()] == [1]


def test_hourly_folds_do_not_write_all_trips_again(spark, tmp_path):
    out, hours = str(tmp_path), 20
    values = [f"NULL AS {c.split(' ')[0]}" for c in live.DETAIL_SCHEMA.split(", ")[3:]]
    schema = {c.split(" ")[0]: c.split(" ")[1] for c in live.CHANGES_SCHEMA.split(", ")}
    for hour in range(hours):
        # Made up for the test: ten new trips an hour, and trip '0' again in each.
        rows = spark.range(hour * 10, hour * 10 + 10).selectExpr("string(id) AS trip_id").union(spark.range(1 if hour else 0).selectExpr("'0'"))
        rows = rows.selectExpr("*", *values, f"{hour} AS msg_offset", f"timestamp'2024-05-18' + make_interval(0, 0, 0, 0, {hour}) AS received_at", "1 AS event_cnt")
        rows = rows.withColumn("hour_start", F.col("received_at")).select(*[F.col(c).cast(kind) for c, kind in schema.items() if c != "batch_id"])
        rows.coalesce(1).write.parquet(f"{out}/dwd_bike_trip_rt_changes/batch_id={hour}")
        assert live.compact_trip_detail(spark, out, hour) == hour
    stored = lambda: spark.read.parquet(*glob.glob(f"{out}/dwd_bike_trip_rt_snapshots/*/trips")).count()
    assert stored() < 3 * hours * 11  # every hour all trips would be ten times that many rows
    detail = live.read_trip_detail(spark, out)
    assert detail.count() == detail.select("trip_id").distinct().count() == hours * 10
    assert [tuple(r)[1:] for r in live.hourly_folds(spark, out).orderBy("hour_start").collect()] == [(10 + (h > 0), 10, int(h > 0), 10 * h + 10) for h in range(hours)]
    before = stored()
    assert live.compact_trip_detail(spark, out) == hours - 1
    assert stored() == before + hours * 10  # the last fold holds every trip once
    assert live.read_trip_detail(spark, out).count() == hours * 10
