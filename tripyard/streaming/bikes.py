"""Live bike job on Structured Streaming: one message topic feeding four keyed sinks.

* ``dwd_bike_trip_rt``       trip detail keyed by trip id, the last-arrived message winning (no watermark)
* ``ads_bike_trip_cnt_1m``   per-minute trips, exact distinct riders, mean ride duration
* ``ads_bike_start_heat_5m`` five-minute start heat per grid cell
* ``ads_bike_end_heat_5m``   five-minute end heat per grid cell (windowed on event time)

Event time ``rt`` drives the windows, with a watermark trailing the largest
event time seen by 30 seconds.  Windows are emitted once, in append mode, when
the watermark passes their end; their state is then evicted.  Events behind
the watermark are left out of the windows (Spark reports them as
``numRowsDroppedByWatermark``) but still update the trip detail.  Every event
moves the watermark of every sink, also one that the sink itself leaves out.

Distinct riders stay exact without holding each window's rider set in one
state row (Spark rejects ``count(DISTINCT)`` on a stream): a first stateful
aggregate keys on (window, rider), a second rolls those rows up per window
via ``window_time``.  Spark propagates the watermark between the two, so a
window is finalized once and its state is evicted at both levels.

Every sink is checkpointed, so a restart resumes from the last committed
offsets: windowed sinks are exactly-once file sinks, and each trip-detail
micro-batch is written to a folder named by its batch id, so a replayed batch
overwrites its own output instead of duplicating it.  When a new clock hour of
arrivals begins, the job folds the batches before it into one row per trip, and
from time to time several folds into one, so that reading the detail costs what
its trips cost, not its batches.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ..functions.numeric import exact_mean, exact_sum, merged_sum
from ..plans import bikes as bk
from ..session import STATE_SETTINGS, apply_settings, state_partitions
from ..sources.tables import path_exists, read_back, upsert_by_key

SINKS = ("dwd_bike_trip_rt", "ads_bike_trip_cnt_1m", "ads_bike_start_heat_5m", "ads_bike_end_heat_5m")
WATERMARK_DELAY = "30 seconds"
COMMIT_INTERVAL = "10 seconds"
DETAIL_SCHEMA = "msg_offset bigint, received_at timestamp, " + bk.EVENT_SCHEMA
CHANGES_SCHEMA = DETAIL_SCHEMA + ", hour_start timestamp, event_cnt bigint, batch_id bigint"
FOLDS_TO_MERGE = 8  # so many folds of the trip detail become one


# ---------------------------------------------------------------- sources

def kafka_messages(spark: SparkSession, servers: str, topic: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """A topic read from its earliest offset, shaped as ``(msg_offset, topic_partition, received_at, value)``.

    Offsets are unique within a partition; the message id combines partition
    and offset so it is unique across the topic.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_offset"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def file_messages(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Message files (Parquet, ``bikes.MESSAGE_SCHEMA``) in a folder, taken oldest first."""
    return (
        spark.readStream.schema(bk.MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each message once, as first received, whatever a consumer that went back receives again.

    The ids seen are part of the saved state, one for every message of the
    topic, because a consumer may go back any distance.  Put this before the
    job from its first start on, so that a restart knows the earlier messages.
    """
    return messages.dropDuplicates(["msg_offset"])


# ---------------------------------------------------------------- windowed aggregates

def with_event_time(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Events with an event time, under a watermark trailing the largest event time by ``delay``."""
    return decoded.where(F.col("rt").isNotNull()).withWatermark("rt", delay)


def trip_counts_stream(events: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per window: trips, exact distinct riders and unrounded mean duration, as a two-level aggregate."""
    per_rider = events.groupBy(F.window("rt", duration).alias("w"), F.col("user_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ride_duration_sec").alias("dur_sum"),
        F.count("ride_duration_sec").alias("dur_n"),
    )
    per_window = per_rider.groupBy(F.window(F.window_time("w"), duration).alias("w2")).agg(
        F.sum("n").alias("trip_cnt"),
        F.count("user_id").alias("uv"),
        F.sum("dur_sum").alias("dur_sum"),
        F.sum("dur_n").alias("dur_n"),
    )
    return per_window.select(
        F.col("w2.start").alias("window_start"),
        F.col("w2.end").alias("window_end"),
        F.col("trip_cnt").cast("long").alias("trip_cnt"),
        F.col("uv").cast("long").alias("uv"),
        F.when(F.col("dur_n") > 0, F.col("dur_sum").cast("double") / F.col("dur_n").cast("double")).alias("avg_duration_sec"),
    )


def grid_heat_stream(events: DataFrame, side: str, duration: str = "5 minutes") -> DataFrame:
    """Per window and start (or end) grid cell: trips, exact distinct riders, exact mean point.

    Events without a cell are left out only after the aggregates: a filter on
    the cell itself would be pushed below the watermark, which would then
    follow the remaining events alone.
    """
    grid, lng, lat = f"{side}_grid", f"{side}_lng", f"{side}_lat"
    per_rider = events.groupBy(F.window("rt", duration).alias("w"), F.col(grid), F.col("user_id")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(lng).alias("lng"),
        exact_sum(lat).alias("lat"),
    )
    per_cell = per_rider.groupBy(F.window(F.window_time("w"), duration).alias("w2"), F.col(grid)).agg(
        F.sum("n").alias("trip_cnt"),
        F.count("user_id").alias("uv"),
        merged_sum("lng").alias("lng"),
        merged_sum("lat").alias("lat"),
        F.max(grid).alias("_cell"),
    )
    return per_cell.where(F.col("_cell").isNotNull()).select(
        F.col("w2.start").alias("window_start"),
        F.col("w2.end").alias("window_end"),
        grid,
        exact_mean("lng").alias("center_lng"),
        exact_mean("lat").alias("center_lat"),
        F.col("trip_cnt").cast("long").alias("trip_cnt"),
        F.col("uv").cast("long").alias("uv"),
    )


# ---------------------------------------------------------------- trip detail sink

def _detail_batch_writer(session: SparkSession, out_dir: str):
    """foreachBatch writer: the batch's newest message per trip and hour of arrival into a folder named by batch id.

    The first batch of a new hour, or after a restart, has those before it folded,
    in ``session``, whose settings for batch jobs the stream's own does not have.
    """
    columns = [f.split(" ")[0] for f in DETAIL_SCHEMA.split(", ")]
    newest_hour = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal newest_hour
        spark, path = batch.sparkSession, f"{out_dir}/dwd_bike_trip_rt_changes/batch_id={batch_id}"
        hourly = batch.groupBy("trip_id", F.date_trunc("hour", "received_at").alias("hour_start")).agg(
            F.max_by(F.struct(*[c for c in columns if c != "trip_id"]), F.struct("received_at", "msg_offset")).alias("latest"),
            F.count(F.lit(1)).alias("event_cnt"),
        )
        hourly.select("trip_id", "latest.*", "hour_start", "event_cnt").write.mode("overwrite").parquet(path)
        hour = spark.read.schema("hour_start timestamp").parquet(path).agg(F.max("hour_start")).first()[0]
        if hour is not None and (newest_hour is None or hour > newest_hour):
            compact_trip_detail(session, out_dir, batch_id - 1)
            newest_hour = hour

    return write


def _numbered_folders(spark: SparkSession, folder: str, key: str) -> list[tuple[int, str]]:
    """Number and path of the sub-folders ``<key>=<number>`` or ``<key>=<number>-...`` of ``folder``, in order (no job)."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted((int(n.split("=", 1)[1].split("-")[0]), f"{folder}/{n}") for n in names if n.startswith(f"{key}="))


class Fold(NamedTuple):
    """A stored part of the trip detail: one row per trip that arrived in the batches ``first`` to ``upto``."""

    upto: int
    first: int
    level: int
    folder: str


def _folds(spark: SparkSession, out_dir: str) -> list[Fold]:
    """The complete folds that hold each folded batch once, oldest first; wider ones stand for those they were made of."""
    found = []
    for upto, path in _numbered_folders(spark, f"{out_dir}/dwd_bike_trip_rt_snapshots", "upto"):
        named = {key: int(number) for key, number in re.findall(r"-(first|level)=(\d+)", path.rsplit("/", 1)[1])}
        found.append(Fold(upto, named.get("first", 0), named.get("level", 0), path))
    folds: list[Fold] = []
    for fold in sorted(found, key=lambda f: (-f.upto, f.first)):
        if (not folds or fold.upto < folds[0].first) and path_exists(spark, f"{fold.folder}/trips/_SUCCESS"):
            folds.insert(0, fold)
    return folds


def _changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_back(spark, f"{out_dir}/dwd_bike_trip_rt_changes", CHANGES_SCHEMA)


def _resolved(spark: SparkSession, folds: Iterable[Fold], changes: DataFrame) -> DataFrame:
    """The last-arrived row per trip; a later batch arrived later, whatever the clocks of the topic's partitions say."""
    rows = changes.drop("hour_start", "event_cnt")
    for fold in folds:
        rows = rows.unionByName(read_back(spark, f"{fold.folder}/trips", DETAIL_SCHEMA).withColumn("batch_id", F.lit(fold.upto).cast("long")))
    return upsert_by_key(None, rows, ["trip_id"], ["batch_id", "received_at", "msg_offset"]).drop("batch_id")


def compact_trip_detail(spark: SparkSession, out_dir: str, last_batch: int | None = None) -> int | None:
    """Fold the trip-detail batches into one row per trip; return the last batch folded so far.

    The live job calls this itself, with the ``last_batch`` to fold, whenever a
    clock hour of arrivals has passed.  It then writes the trips of that hour
    alone; every ``FOLDS_TO_MERGE`` folds of a kind become one wider fold, so a
    trip is written again a few times, not every hour.  Call it without
    ``last_batch`` after the job has ended: all trips are then in one fold.
    Readers take the newest row of a trip from the folds and the batches after
    them, so they see every trip once, also during a fold.  Nothing is deleted:
    earlier folds and batch folders stay for audit or for replaying from them.
    """
    out_dir = out_dir.rstrip("/")
    folds = _folds(spark, out_dir)
    upto = folds[-1].upto if folds else -1
    batches = [n for n, _ in _numbered_folders(spark, f"{out_dir}/dwd_bike_trip_rt_changes", "batch_id") if n > upto and (last_batch is None or n <= last_batch)]
    if not batches and (last_batch is not None or len(folds) < 2):
        return upto if folds else None
    merged, level = [], 0
    if last_batch is None:
        merged, level = folds, max((f.level for f in folds), default=0)
    else:
        while len(same := folds[len(folds) - len(merged) - FOLDS_TO_MERGE + 1 : len(folds) - len(merged)]) == FOLDS_TO_MERGE - 1 and all(f.level == level for f in same):
            merged, level = same + merged, level + 1
    newest = batches[-1] if batches else upto
    changes = _changes(spark, out_dir).where((F.col("batch_id") > F.lit(upto)) & (F.col("batch_id") <= F.lit(newest)))
    name = f"upto={newest}-first={merged[0].first if merged else upto + 1}-level={level}-{uuid.uuid4().hex[:8]}"
    _resolved(spark, merged, changes).write.parquet(f"{out_dir}/dwd_bike_trip_rt_snapshots/{name}/trips")
    return newest


def hourly_folds(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per hour of arrival folded so far: events, new and replaced trips, and the rows the trip detail then had."""
    out_dir = out_dir.rstrip("/")
    folds = _folds(spark, out_dir)
    changes = _changes(spark, out_dir).where(F.col("batch_id") <= F.lit(folds[-1].upto if folds else -1))
    trips = changes.select("trip_id", "hour_start", "event_cnt").repartition("trip_id").groupBy("trip_id", "hour_start").agg(F.sum("event_cnt").alias("event_cnt"))
    new = F.col("hour_start") == F.min("hour_start").over(Window.partitionBy("trip_id"))
    hours = trips.withColumn("new", new).groupBy("hour_start").agg(
        F.sum("event_cnt").alias("event_cnt"), F.count_if("new").alias("new_trips"), F.count_if(~F.col("new")).alias("replaced_trips")
    )
    so_far = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row an hour
    return hours.withColumn("trip_cnt", F.sum("new_trips").over(so_far))


def read_trip_detail(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed trip detail: what is folded plus later batches, last-arrived message per trip."""
    out_dir = out_dir.rstrip("/")
    folds = _folds(spark, out_dir)
    later = _changes(spark, out_dir).where(F.col("batch_id") > F.lit(folds[-1].upto if folds else -1))
    return bk.typed_detail(_resolved(spark, folds, later))


def read_window_sink(spark: SparkSession, out_dir: str, sink: str) -> DataFrame:
    """Rows of a windowed sink (only committed files are read)."""
    schema = {
        "ads_bike_trip_cnt_1m": bk.COUNTS_SCHEMA,
        "ads_bike_start_heat_5m": bk.START_HEAT_SCHEMA,
        "ads_bike_end_heat_5m": bk.END_HEAT_SCHEMA,
    }[sink]
    path = f"{out_dir}/{sink}"
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- the job

class DropCounter(StreamingQueryListener):
    """Adds up, per query, the rows its stateful operators drop behind the watermark."""

    def __init__(self):
        self.dropped: dict[str, int] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        rows = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        key = str(event.progress.runId)
        self.dropped[key] = self.dropped.get(key, 0) + rows

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))


@dataclass
class BikeStreams:
    """Handles of a running bike job."""

    queries: dict[str, StreamingQuery] = field(default_factory=dict)
    drops: DropCounter = field(default_factory=DropCounter)

    def await_all(self) -> None:
        for q in self.queries.values():
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries.values():
            q.stop()

    def late_rows_dropped(self, timeout: float = 30.0) -> dict[str, int]:
        """Rows each windowed sink has left out since the job started, because they came behind the watermark.

        Counted over every micro-batch and every stateful operator.  An operator
        after the first sees one row per window and rider, so a rider's events
        dropped there count once.  For a sink that has stopped, this waits up to
        ``timeout`` seconds for its last report.
        """
        until = time.monotonic() + timeout
        windowed = {name: q for name, q in self.queries.items() if name != SINKS[0]}
        while time.monotonic() < until and any(not q.isActive and str(q.runId) not in self.drops.ended for q in windowed.values()):
            time.sleep(0.05)
        return {name: self.drops.dropped.get(str(q.runId), 0) for name, q in windowed.items()}


def start_bike_streams(
    spark: SparkSession,
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    sinks: Iterable[str] = SINKS,
    available_now: bool = False,
    commit_interval: str = COMMIT_INTERVAL,
    partitions: int | None = None,
) -> BikeStreams:
    """Start the four sinks (or a subset) from one message stream; return their handles.

    ``available_now`` processes everything available and stops (replays and
    backfills); otherwise a micro-batch commits every ``commit_interval``.
    Window state lives in the RocksDB state store when the session names no
    other provider, in ``partitions`` parts (see ``session.state_partitions``).
    """
    apply_settings(spark, STATE_SETTINGS)
    decoded = bk.decode_events(messages)
    events = with_event_time(decoded)
    out_dir, checkpoint_dir = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    streams = BikeStreams()
    spark.streams.addListener(streams.drops)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=commit_interval)

    for sink in sinks:
        ckpt = f"{checkpoint_dir}/{sink}"
        if sink == "dwd_bike_trip_rt":
            rows = decoded.where(F.col("trip_id").isNotNull()).drop("rt")
            writer = rows.writeStream.foreachBatch(_detail_batch_writer(spark, out_dir))
            writer = writer.option("checkpointLocation", ckpt)
        else:
            frame = {
                "ads_bike_trip_cnt_1m": lambda: trip_counts_stream(events, "1 minute"),
                "ads_bike_start_heat_5m": lambda: grid_heat_stream(events, "start", "5 minutes"),
                "ads_bike_end_heat_5m": lambda: grid_heat_stream(events, "end", "5 minutes"),
            }[sink]()
            writer = (
                frame.writeStream.outputMode("append")
                .format("parquet")
                .option("path", f"{out_dir}/{sink}")
                .option("checkpointLocation", ckpt)
            )
        with state_partitions(spark, partitions):
            streams.queries[sink] = trigger(writer).start()
    return streams


def window_drops(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Per windowed sink: events that belong in it, late ones, those counted and those left out.

    ``messages`` is everything the job has read, and all its windows have
    closed, so an event not counted is one that came after its window closed.
    Spark's own figure (``BikeStreams.late_rows_dropped``) counts rows already
    grouped by rider; this one counts single events.
    """
    decoded = bk.decode_events(messages)
    late = bk.late_events(decoded).select("msg_offset", F.lit(1).alias("_late"))
    events = decoded.where(F.col("rt").isNotNull()).select("msg_offset", "start_grid", "end_grid").join(late, "msg_offset", "left")
    belongs = {SINKS[1]: F.lit(True), SINKS[2]: F.col("start_grid").isNotNull(), SINKS[3]: F.col("end_grid").isNotNull()}
    totals = events.agg(*[
        F.struct(
            F.lit(sink).alias("sink"), F.count_if(cond).alias("event_cnt"), F.count_if(cond & F.col("_late").isNotNull()).alias("late_cnt")
        ).alias(sink)
        for sink, cond in belongs.items()
    ]).select(F.inline(F.array(*belongs)))
    counted = None
    for sink in belongs:
        part = read_window_sink(spark, out_dir, sink).agg(F.coalesce(F.sum("trip_cnt"), F.lit(0)).alias("counted_cnt")).withColumn("sink", F.lit(sink))
        counted = part if counted is None else counted.unionByName(part)
    return totals.join(counted, "sink").select(
        "sink", "event_cnt", "late_cnt", "counted_cnt", (F.col("event_cnt") - F.col("counted_cnt")).alias("dropped_cnt")
    )


def window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per windowed sink and window, its rows and the events they count; one more row counts the trip detail."""
    out = read_trip_detail(spark, out_dir).agg(F.count(F.lit(1)).alias("row_cnt")).select(
        F.lit(SINKS[0]).alias("sink"), F.lit(None).cast("timestamp").alias("window_start"), "row_cnt", F.lit(None).cast("long").alias("event_cnt")
    )
    for sink in SINKS[1:]:
        rows = read_window_sink(spark, out_dir, sink).groupBy("window_start")
        part = rows.agg(F.count(F.lit(1)).alias("row_cnt"), F.sum("trip_cnt").alias("event_cnt"))
        out = out.unionByName(part.withColumn("sink", F.lit(sink)))
    return out


def sink_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(sink, row_cnt)`` for the four sinks as they stand."""
    parts = [read_trip_detail(spark, out_dir).agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(SINKS[0]).alias("sink"), "row_cnt")]
    for sink in SINKS[1:]:
        parts.append(read_window_sink(spark, out_dir, sink).agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(sink).alias("sink"), "row_cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("sink", F.col("row_cnt").cast("long"))
