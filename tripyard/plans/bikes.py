"""Shared-bike trip events: decoding, validation, keyed trip detail and event-time windows.

Messages arrive as JSON text from a three-partition topic, in arrival order
``(received_at, msg_offset)``.  These transforms work on a batch table of
messages; ``tripyard.streaming.bikes`` runs the same decoding and windows as
a Structured Streaming job.

Distinct riders (``uv``) are exact.  In batch, Spark plans an exact distinct
count as a two-level aggregate (by window and rider first), so a busy window
is spread over many tasks rather than gathered into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_mean, exact_sum
from ..functions.text import second_text, strict_date, strict_timestamp
from ..operators.ordered import number_in_order, prior_running_max
from ..operators.sketches import distinct_estimate, distinct_summaries, merged_distinct

# The fifteen event fields of a message body, with their types, in message order.
EVENT_FIELDS = [
    ("trip_id", "string"), ("company_id", "string"), ("user_id", "string"),
    ("start_time", "string"), ("end_time", "string"), ("event_time", "string"),
    ("start_lng", "double"), ("start_lat", "double"), ("end_lng", "double"), ("end_lat", "double"),
    ("ride_duration_sec", "int"), ("start_grid", "string"), ("end_grid", "string"),
    ("coord_sys", "string"), ("event_date", "string"),
]
EVENT_NAMES = [n for n, _ in EVENT_FIELDS]
EVENT_SCHEMA = ", ".join(f"{n} {t}" for n, t in EVENT_FIELDS)
MESSAGE_SCHEMA = "msg_offset bigint, topic_partition int, received_at timestamp, value string"
TRIP_DETAIL_SCHEMA = (
    "trip_id string, company_id string, user_id string, start_time timestamp, end_time timestamp, "
    "event_time timestamp, start_lng double, start_lat double, end_lng double, end_lat double, "
    "ride_duration_sec int, start_grid string, end_grid string, coord_sys string, event_date date"
)
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, trip_cnt bigint, uv bigint, avg_duration_sec double"
START_HEAT_SCHEMA = (
    "window_start timestamp, window_end timestamp, start_grid string, center_lng double, "
    "center_lat double, trip_cnt bigint, uv bigint"
)
END_HEAT_SCHEMA = START_HEAT_SCHEMA.replace("start_grid", "end_grid")
QUARANTINE_SCHEMA = "msg_offset bigint, received_at timestamp, reason string, value string"

WATERMARK_DELAY_SEC = 30
_INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


# ---------------------------------------------------------------- decoding

def is_json_object(value: Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar, or malformed text)."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(value)).startswith("OBJECT") & _is_one_value(value), F.lit(False))


def _is_one_value(value: Column) -> Column:
    """True when nothing follows the first JSON value; parsers stop there and would not notice."""
    return F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1


_CORRUPT = "_corrupt_record"


def event_struct(value: Column) -> Column:
    """The fifteen event fields of a JSON body, plus ``_corrupt_record``.

    A field of the wrong JSON type is NULL (a quoted number in a numeric field
    stays NULL rather than being converted); the other fields are still read.
    ``_corrupt_record`` holds the body whenever the parser hit anything it
    could not take as is: malformed or single-quoted text, a non-object, or a
    wrongly typed field.  NULL or empty bodies give a NULL struct.
    """
    return F.from_json(
        value,
        EVENT_SCHEMA + f", {_CORRUPT} string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT},
    )


def _parsed_object(parsed: Column, value: Column) -> Column:
    """True when the body is a JSON object.

    Clean bodies are settled by the one ``from_json`` pass; only the rare
    bodies the parser flagged are parsed again, strictly, to tell a wrongly
    typed field inside an object from text that is not an object at all.
    """
    return parsed.isNotNull() & _is_one_value(value) & (parsed.getField(_CORRUPT).isNull() | is_json_object(value))


def decode_events(messages: DataFrame) -> DataFrame:
    """One row per message whose body is a JSON object; ``rt`` is the strict event time.

    Bodies that are NULL, blank, malformed or not an object are skipped;
    ``{}`` gives a row of NULL fields.  Each body is parsed once (a second,
    strict parse only for the few the first pass flags).  Works on a batch or
    a streaming frame.
    """
    parsed = messages.select("msg_offset", "received_at", "value", event_struct(F.col("value")).alias("_e"))
    objects = parsed.where(_parsed_object(F.col("_e"), F.col("value")))
    return objects.select(
        "msg_offset", "received_at",
        *[F.col(f"_e.{n}").alias(n) for n in EVENT_NAMES],
        strict_timestamp(F.col("_e.event_time")).alias("rt"),
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages a strict event-log reader rejects, with the first reason that applies.

    ``not_json``: NULL, blank or not a JSON object.  ``bad_event_time``: the
    event time is absent, NULL or not exactly ``yyyy-MM-dd HH:mm:ss``.
    ``bad_duration``: a ride duration is present but not a JSON integer.
    """
    v = F.col("value")
    parsed = event_struct(v)
    # Only bodies the first pass flagged can hold a non-integer duration.
    duration_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(v), "$.ride_duration_sec", "variant"))
    bad_duration = parsed.getField(_CORRUPT).isNotNull() & duration_type.isNotNull() & ~duration_type.isin(*_INTEGER_VARIANTS)
    reason = (
        F.when(~F.coalesce(_parsed_object(parsed, v), F.lit(False)), "not_json")
        .when(strict_timestamp(parsed.getField("event_time")).isNull(), "bad_event_time")
        .when(bad_duration, "bad_duration")
    )
    flagged = messages.select("msg_offset", "received_at", reason.alias("reason"), "value")
    return flagged.where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- keyed detail

def typed_detail(decoded: DataFrame) -> DataFrame:
    """Event fields with the three times as timestamps and the event date as a date."""
    return decoded.select(
        "trip_id", "company_id", "user_id",
        strict_timestamp(F.col("start_time")).alias("start_time"),
        strict_timestamp(F.col("end_time")).alias("end_time"),
        strict_timestamp(F.col("event_time")).alias("event_time"),
        "start_lng", "start_lat", "end_lng", "end_lat", "ride_duration_sec",
        "start_grid", "end_grid", "coord_sys",
        strict_date(F.col("event_date")).alias("event_date"),
    )


def trip_detail(decoded: DataFrame) -> DataFrame:
    """One row per trip id: the message that arrived last wins (resends and corrections resolved).

    ``max_by`` keyed on ``(received_at, msg_offset)`` is combined map-side, so
    a trip resent many times never collects its versions in one place.
    """
    rows = decoded.where(F.col("trip_id").isNotNull())
    order = F.struct("received_at", "msg_offset")
    value_cols = [n for n in EVENT_NAMES if n != "trip_id"]
    latest = rows.groupBy("trip_id").agg(F.max_by(F.struct(*value_cols), order).alias("_last"))
    flat = latest.select("trip_id", *[F.col(f"_last.{c}").alias(c) for c in value_cols])
    return typed_detail(flat)


# ---------------------------------------------------------------- windows

def _window(duration: str) -> Column:
    return F.window("rt", duration)


def trip_counts(decoded: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per tumbling window of event time: events, exact distinct riders, unrounded mean duration."""
    rows = decoded.where(F.col("rt").isNotNull())
    agg = rows.groupBy(_window(duration).alias("w")).agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        F.count_distinct("user_id").alias("uv"),
        F.sum("ride_duration_sec").alias("_dur_sum"),
        F.count("ride_duration_sec").alias("_dur_n"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "trip_cnt",
        F.col("uv").cast("long").alias("uv"),
        F.when(F.col("_dur_n") > 0, F.col("_dur_sum").cast("double") / F.col("_dur_n").cast("double")).alias("avg_duration_sec"),
    )


def grid_heat(decoded: DataFrame, side: str, duration: str = "5 minutes") -> DataFrame:
    """Per tumbling window of event time and start (or end) grid cell: trips, riders, mean point.

    ``side`` is ``'start'`` or ``'end'``.  Windows are always on the event
    time, never on the trip's end time.  The centre is the exact mean of the
    coordinates as written, so it does not depend on the order of addition.
    """
    grid, lng, lat = f"{side}_grid", f"{side}_lng", f"{side}_lat"
    rows = decoded.where(F.col("rt").isNotNull() & F.col(grid).isNotNull())
    agg = rows.groupBy(_window(duration).alias("w"), F.col(grid)).agg(
        exact_sum(lng).alias("_lng"),
        exact_sum(lat).alias("_lat"),
        F.count(F.lit(1)).alias("trip_cnt"),
        F.count_distinct("user_id").alias("uv"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        grid,
        exact_mean("_lng").alias("center_lng"),
        exact_mean("_lat").alias("center_lat"),
        "trip_cnt",
        F.col("uv").cast("long").alias("uv"),
    )


def newest_windows(decoded: DataFrame, duration: str = "5 minutes") -> dict[str, int | None]:
    """Start, in microseconds, of the newest window with a start (``'start'``) and an end (``'end'``) grid cell."""
    begun = decoded.where(F.col("rt").isNotNull()).select("start_grid", "end_grid", F.unix_micros(_window(duration)["start"]).alias("_begin"))
    return begun.agg(*[F.max(F.when(F.col(f"{side}_grid").isNotNull(), F.col("_begin"))).alias(side) for side in ("start", "end")]).first().asDict()


def trip_counts_approx(decoded: DataFrame, duration: str = "1 minute", rsd: float = 0.01) -> DataFrame:
    """Per window: exact event count and a HyperLogLog++ estimate of distinct riders.

    The sketch is merged map-side with a fixed-size state per window, so the
    cost no longer grows with the number of riders; ``rsd = 0.01`` keeps the
    estimate well inside 10 % of the exact count.
    """
    rows = decoded.where(F.col("rt").isNotNull())
    agg = rows.groupBy(_window(duration).alias("w")).agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        F.approx_count_distinct("user_id", rsd).alias("uv_est"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "trip_cnt", F.col("uv_est").cast("double").alias("uv_est"),
    )


# ---------------------------------------------------------------- arrival-order checks

def late_events(decoded: DataFrame, delay_sec: int = WATERMARK_DELAY_SEC) -> DataFrame:
    """Events that arrived behind a watermark trailing the largest event time seen so far.

    For each event in arrival order, ``max_prior_rt`` is the largest event time
    among events that arrived strictly before it; the event is late when its
    own time is at or before ``max_prior_rt - delay``.
    """
    rows = decoded.where(F.col("rt").isNotNull()).select(
        "msg_offset", "trip_id", "rt", "received_at", F.unix_micros("rt").alias("_rt_us")
    )
    scanned = prior_running_max(rows, [F.col("received_at"), F.col("msg_offset")], "_rt_us", "_prior_us")
    late = scanned.where(F.col("_rt_us") <= F.col("_prior_us") - F.lit(delay_sec * 1_000_000))
    return late.select(
        "msg_offset", "trip_id", "rt", "received_at",
        F.timestamp_micros("_prior_us").alias("max_prior_rt"),
        ((F.col("_prior_us") - F.col("_rt_us")) / F.lit(1e6)).alias("behind_sec"),
    )


def earliest_events(decoded: DataFrame, limit: int = 0) -> DataFrame:
    """Events in replay order (event time, trip id with NULLs first, offset) numbered from 1.

    ``limit`` greater than 0 keeps only the first ``limit`` events.
    """
    rows = decoded.where(F.col("rt").isNotNull()).select("msg_offset", "trip_id", "rt")
    order = [F.col("rt").asc(), F.col("trip_id").asc_nulls_first(), F.col("msg_offset").asc()]
    numbered = number_in_order(rows, order, "seq")
    if limit > 0:
        numbered = numbered.where(F.col("seq") <= F.lit(limit))
    return numbered.select("seq", "msg_offset", "trip_id", "rt")


# ---------------------------------------------------------------- re-encoding and replay

def republish(decoded: DataFrame) -> DataFrame:
    """Each decoded event as a clean JSON message holding exactly the fifteen fields (NULLs written)."""
    body = F.to_json(F.struct(*[F.col(n) for n in EVENT_NAMES]), {"ignoreNullFields": "false"})
    return decoded.select("msg_offset", body.alias("value"))


def rebase_events(decoded: DataFrame, anchor: str, speedup: float = 60.0, cycle: int = 1) -> DataFrame:
    """Move events onto a compressed timeline starting at ``anchor`` and re-key every trip.

    ``t = anchor + (rt - min rt) / max(speedup, 1)`` to the nearest microsecond;
    start and event time become ``t``, the end time ``t`` plus the ride
    duration (durations are not compressed), and the trip id is the MD5 of
    ``old id|cycle|t`` with ``t`` in ISO form.  The minimum event time is one
    scalar aggregate.
    """
    rows = decoded.where(F.col("trip_id").isNotNull() & F.col("rt").isNotNull() & F.col("ride_duration_sec").isNotNull())
    first_us = rows.agg(F.min(F.unix_micros("rt")).alias("m")).first()["m"]
    if first_us is None:
        first_us = 0
    anchor_us = F.unix_micros(F.lit(anchor).cast("timestamp"))
    factor = float(max(speedup, 1.0))
    t_us = anchor_us + F.bround((F.unix_micros("rt") - F.lit(first_us)).cast("double") / F.lit(factor), 0).cast("long")
    t = F.timestamp_micros(t_us)
    frac = F.pmod(t_us, F.lit(1_000_000))
    iso = F.concat(
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
    new_id = F.md5(F.concat(F.col("trip_id"), F.lit(f"|{cycle}|"), iso))
    end = F.timestamp_micros(t_us + F.col("ride_duration_sec").cast("long") * F.lit(1_000_000))
    return rows.select(
        "msg_offset",
        new_id.alias("trip_id"),
        "company_id", "user_id",
        second_text(t).alias("start_time"),
        second_text(end).alias("end_time"),
        second_text(t).alias("event_time"),
        "start_lng", "start_lat", "end_lng", "end_lat", "ride_duration_sec",
        "start_grid", "end_grid", "coord_sys",
        F.date_format(t, "yyyy-MM-dd").alias("event_date"),
    )


# ---------------------------------------------------------------- operator view

COMPANY_DAY_SCHEMA = "event_day date, company_id string, trip_cnt bigint, uv bigint, avg_duration_sec double"


def company_day_stat(decoded: DataFrame) -> DataFrame:
    """Per event-time day (UTC) and company: events, exact distinct riders and mean ride duration.

    Events without an event time are left out; a NULL company forms its own
    group.  The distinct count is planned as a two-level aggregate, so a
    company with most of the riders is still spread over many tasks.
    """
    rows = decoded.where(F.col("rt").isNotNull())
    agg = rows.groupBy(F.to_date("rt").alias("event_day"), F.col("company_id")).agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        F.count_distinct("user_id").alias("uv"),
        F.sum("ride_duration_sec").alias("_dur_sum"),
        F.count("ride_duration_sec").alias("_dur_n"),
    )
    return agg.select(
        "event_day", "company_id", "trip_cnt", F.col("uv").cast("long").alias("uv"),
        F.when(F.col("_dur_n") > 0, F.col("_dur_sum").cast("double") / F.col("_dur_n").cast("double")).alias("avg_duration_sec"),
    )


# ---------------------------------------------------------------- rebalancing

def grid_balance(detail: DataFrame) -> DataFrame:
    """Per clock hour and grid cell: rides leaving and arriving, their difference, and its running sum.

    The running sum goes over one row per hour of a cell, not over its rides.
    """
    side = lambda time, grid, leaves: F.struct(F.date_trunc("hour", time).alias("hour_start"), F.col(grid).alias("grid"), F.lit(leaves).alias("leaves"))
    ends = detail.select(F.inline(F.array(side("start_time", "start_grid", 1), side("end_time", "end_grid", 0)))).where("hour_start IS NOT NULL AND grid IS NOT NULL")
    hours = ends.groupBy("hour_start", "grid").agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals"))
    net = F.col("arrivals") - F.col("departures")
    return hours.select("hour_start", "grid", "departures", "arrivals", net.alias("net_change"), F.sum(net).over(Window.partitionBy("grid").orderBy("hour_start")).alias("running_change"))


def riders_by_minute(decoded: DataFrame) -> DataFrame:
    """Per minute with an event: a sketch of its riders, to be stored."""
    return distinct_summaries(decoded.where(F.col("rt").isNotNull()), [F.date_trunc("minute", "rt").alias("minute")], "user_id")


def returning_riders(minutes: DataFrame, hours: int = 24) -> DataFrame:
    """Per hour: its riders, those of the ``hours`` that end with it, and those who rode in the ``hours`` before it.

    All three are estimates from the stored ``riders_by_minute``.  An hour's sketch is handed
    to every later hour that looks back on it, so each answer meets a fixed number of them.
    """
    hourly = minutes.groupBy(F.date_trunc("hour", "minute").alias("hour_start")).agg(merged_distinct("seen").alias("seen"))
    later = F.col("hour_start") + F.make_dt_interval(hours=F.col("ago"))
    handed = hourly.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(hours)))).select(later.alias("hour_start"), "ago", F.col("seen").alias("earlier"))
    trailing = handed.groupBy("hour_start").agg(
        merged_distinct(F.when(F.col("ago") < hours, F.col("earlier"))).alias("day"), merged_distinct(F.when(F.col("ago") > 0, F.col("earlier"))).alias("before"),
    )
    return hourly.join(trailing, "hour_start").select(
        "hour_start", distinct_estimate(F.col("seen")).alias("rider_est"), distinct_estimate(F.col("day")).alias("day_est"),
        distinct_estimate(F.theta_intersection("seen", "before")).alias("returning_est"),
    )
