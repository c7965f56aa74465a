"""Runnable bike jobs over a table of consumed messages (batch rebuilds, checks and panels)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import bikes as bk
from ..plans import reports
from ..session import shared_dir
from ..sources.sinks import publish_events
from ..sources.tables import overwrite_table, read_back
from .common import inputs, run_dir

REPLAY_ANCHOR = "2030-01-01 00:00:00"


def decoded_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    (messages,) = inputs(spark, data_dir, "bike_messages")
    return bk.decode_events(messages)


def counts_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.trip_counts(decoded_frame(spark, data_dir), "1 minute")


def start_heat_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.grid_heat(decoded_frame(spark, data_dir), "start", "5 minutes")


def end_heat_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.grid_heat(decoded_frame(spark, data_dir), "end", "5 minutes")


def bike_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event fields of every message whose body is a JSON object."""
    return decoded_frame(spark, data_dir)


def bike_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a strict reader would reject, with the reason, written to a quarantine table."""
    (messages,) = inputs(spark, data_dir, "bike_messages")
    path = f"{run_dir(spark, 'bike_message_quarantine')}/bike_message_quarantine"
    overwrite_table(bk.quarantine(messages), path)
    return read_back(spark, path, bk.QUARANTINE_SCHEMA)


def bike_trip_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip detail keyed by trip id, the last-arrived message winning, stored as a keyed table."""
    path = f"{run_dir(spark, 'dwd_bike_trip')}/dwd_bike_trip"
    overwrite_table(bk.trip_detail(decoded_frame(spark, data_dir)), path)
    return read_back(spark, path, bk.TRIP_DETAIL_SCHEMA)


def bike_trip_counts_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute trips, exact distinct riders and mean ride duration, rebuilt from all events."""
    return counts_frame(spark, data_dir)


def bike_start_heat_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute trip-start heat per grid cell."""
    return start_heat_frame(spark, data_dir)


def bike_end_heat_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute trip-end heat per grid cell, windowed on event time."""
    return end_heat_frame(spark, data_dir)


def bike_uv_approx_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute exact trips with an approximate distinct-rider count."""
    return bk.trip_counts_approx(decoded_frame(spark, data_dir), "1 minute")


def bike_late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived behind the 30-second watermark."""
    return bk.late_events(decoded_frame(spark, data_dir), bk.WATERMARK_DELAY_SEC)


def earliest_events(spark: SparkSession, data_dir: str, limit: int = 0) -> DataFrame:
    """The event log in replay order, numbered; ``limit`` 0 keeps all events."""
    return bk.earliest_events(decoded_frame(spark, data_dir), limit)


def rebase_events(spark: SparkSession, data_dir: str, anchor: str = REPLAY_ANCHOR, speedup: float = 60.0, cycle: int = 1) -> DataFrame:
    """The event log moved onto a compressed timeline at ``anchor`` with new trip ids."""
    return bk.rebase_events(decoded_frame(spark, data_dir), anchor, speedup, cycle)


def bike_event_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events re-encoded as clean JSON messages, written one per line to an output folder."""
    out = bk.republish(decoded_frame(spark, data_dir))
    publish_events(out, f"{run_dir(spark, 'bike_event_republish')}/messages", "text")
    return out


# ---------------------------------------------------------------- panels

def latest_bike_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest non-NULL trip count, distinct riders and mean duration."""
    return reports.latest_bike_kpis(counts_frame(spark, data_dir))


def bike_trip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute trips, riders and mean duration in time order."""
    return reports.bike_trip_series(counts_frame(spark, data_dir))


def _newest_heat(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Start and end heat of each side's newest window only, frozen with a reliable checkpoint.

    One pass finds when each side's newest window starts; only the events from
    there on are then aggregated.
    """
    shared_dir(spark)
    decoded = decoded_frame(spark, data_dir)
    newest = bk.newest_windows(decoded, "5 minutes")
    return tuple(bk.grid_heat(decoded.where(F.col("rt") >= F.timestamp_micros(F.lit(newest[side]))), side, "5 minutes").checkpoint() for side in ("start", "end"))


def latest_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest 500 cells of the newest five-minute window, for starts and for ends."""
    start, end = _newest_heat(spark, data_dir)
    return reports.latest_heat_points(start, end, 500)


def latest_top_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest 20 cells of the newest five-minute window with distinct riders, for starts and ends."""
    start, end = _newest_heat(spark, data_dir)
    return reports.latest_top_grids(start, end, 20)


def bike_company_day_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and operating company: trips, exact distinct riders and mean ride duration."""
    return bk.company_day_stat(decoded_frame(spark, data_dir))


def bike_grid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rides leaving and arriving per grid cell, with the running surplus or shortage."""
    return bk.grid_balance(bk.trip_detail(decoded_frame(spark, data_dir)))


def bike_returning_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per hour and trailing day, and how many had ridden in the day before, from one stored summary per minute."""
    path = f"{run_dir(spark, 'bike_riders_1m')}/bike_riders_1m"
    overwrite_table(bk.riders_by_minute(decoded_frame(spark, data_dir)), path)
    return bk.returning_riders(read_back(spark, path, "minute timestamp, seen binary"))
