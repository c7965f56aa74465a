"""Runnable taxi and data-quality jobs: each takes a session and the folder holding the raw tables.

Jobs that publish a table write it below a fresh folder in the shared scratch
area (dated tables by ``biz_date``, replacing only the dates produced) and
return what was written, read back.  Dashboard and check answers are computed
from the raw tables through the same transforms.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..operators.flows import flow_ranks
from ..plans import flights as fl
from ..plans import quality as qa
from ..plans import reports
from ..plans import taxi as tx
from ..session import shared_dir
from ..sources.tables import append_partitions, overwrite_partitions, overwrite_table, read_back
from .common import inputs, run_dir

DASHBOARD_DATE = "2025-01-15"
NOT_NULL_COLUMNS = ["pickup_location_id", "fare_amount", "total_amount", "trip_distance"]


def ingest_frame(spark: SparkSession, data_dir: str, biz_date=None) -> DataFrame:
    (raw,) = inputs(spark, data_dir, "taxi_trips")
    return tx.taxi_ingest(raw, biz_date)


def zone_dim_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = inputs(spark, data_dir, "taxi_zones")
    return tx.zone_dim(raw)


def detail_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.taxi_detail(ingest_frame(spark, data_dir), zone_dim_frame(spark, data_dir))


def day_stat_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.taxi_day_stat(detail_frame(spark, data_dir))


def overview_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.taxi_daily_overview(day_stat_frame(spark, data_dir))


def zone_stat_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.pickup_zone_day_stat(detail_frame(spark, data_dir))


def zone_top_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.pickup_zone_top10(zone_stat_frame(spark, data_dir))


def hour_trend_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.pickup_hour_trend(tx.pickup_hour_stat(detail_frame(spark, data_dir)))


def quality_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.quality_overview(detail_frame(spark, data_dir))


def rules_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.rule_results(detail_frame(spark, data_dir))


def _publish_dated(spark: SparkSession, df: DataFrame, name: str, schema: str) -> DataFrame:
    path = f"{run_dir(spark, name)}/{name}"
    overwrite_partitions(df, path, "biz_date")
    return read_back(spark, path, schema)


# ---------------------------------------------------------------- tables

def taxi_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a pickup time tagged with their business date, written by date."""
    return _publish_dated(spark, ingest_frame(spark, data_dir), "ods_yellow_taxi_trip", tx.TRIP_INGEST_SCHEMA)


def zone_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension with snake-case names, replaced whole."""
    path = f"{run_dir(spark, 'dim_taxi_zone')}/dim_taxi_zone"
    overwrite_table(zone_dim_frame(spark, data_dir), path)
    return read_back(spark, path, tx.ZONE_DIM_SCHEMA)


def taxi_trip_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trip detail with zone names, trip key and validity flags, written by date."""
    return _publish_dated(spark, detail_frame(spark, data_dir), "dwd_taxi_trip_detail", tx.TRIP_DETAIL_SCHEMA)


def taxi_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day summary and daily overview with the abnormal rate, both written by date."""
    folder = run_dir(spark, "taxi_daily_overview")
    overwrite_partitions(day_stat_frame(spark, data_dir), f"{folder}/dws_taxi_day_stat", "biz_date")
    day = read_back(spark, f"{folder}/dws_taxi_day_stat", tx.DAY_STAT_SCHEMA)
    overwrite_partitions(tx.taxi_daily_overview(day), f"{folder}/ads_taxi_daily_overview", "biz_date")
    return read_back(spark, f"{folder}/ads_taxi_daily_overview", tx.DAILY_OVERVIEW_SCHEMA)


def pickup_zone_day_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and amounts per business date and pickup zone, written by date."""
    return _publish_dated(spark, zone_stat_frame(spark, data_dir), "dws_pickup_zone_day_stat", tx.ZONE_DAY_STAT_SCHEMA)


def pickup_zone_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones per business date, written by date."""
    return _publish_dated(spark, zone_top_frame(spark, data_dir), "ads_pickup_zone_top10", tx.ZONE_TOP10_SCHEMA)


def pickup_hour_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour summary and hourly trend with the abnormal rate, both written by date."""
    folder = run_dir(spark, "pickup_hour_trend")
    overwrite_partitions(tx.pickup_hour_stat(detail_frame(spark, data_dir)), f"{folder}/dws_pickup_hour_stat", "biz_date")
    hours = read_back(spark, f"{folder}/dws_pickup_hour_stat", tx.HOUR_STAT_SCHEMA)
    overwrite_partitions(tx.pickup_hour_trend(hours), f"{folder}/ads_pickup_hour_trend", "biz_date")
    return read_back(spark, f"{folder}/ads_pickup_hour_trend", tx.HOUR_TREND_SCHEMA)


def taxi_quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date valid and invalid trips and per-rule failure rates, written by date."""
    return _publish_dated(spark, quality_frame(spark, data_dir), "ads_taxi_quality_overview", qa.QUALITY_OVERVIEW_SCHEMA)


def taxi_quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date, per-rule results in long format from one scan of the detail, written by date."""
    return _publish_dated(spark, rules_frame(spark, data_dir), "ads_taxi_quality_rule_result", qa.RULE_RESULT_SCHEMA)


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared rule: rows with a NULL pickup id, fare, total or distance, per business date."""
    return qa.not_null_check(detail_frame(spark, data_dir), NOT_NULL_COLUMNS)


def row_count_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared rule: dates whose trip count moves more than half from the previous date present."""
    return qa.row_count_fluctuation(detail_frame(spark, data_dir), 0.5)


def row_count_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose trip count is unusual for their weekday."""
    return qa.weekday_anomalies(detail_frame(spark, data_dir))


def taxi_quality_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed trips per date, borough and zone, with all subtotals."""
    return qa.quality_by_area(detail_frame(spark, data_dir))


def quality_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two quality runs to a history table and list the newest runs."""
    path = f"{run_dir(spark, 'quality_run_history')}/ads_taxi_quality_run_history"
    for run_id, run_at in [("r1", "2025-02-01 02:00:00"), ("r2", "2025-02-02 02:00:00")]:
        append_partitions(qa.tag_run(rules_frame(spark, data_dir), run_id, run_at), path, "run_id")
    return qa.newest_runs(read_back(spark, path, qa.RUN_HISTORY_SCHEMA), 5)


def quality_rules_run(spark: SparkSession, data_dir: str, rules: str | None = None, history: str | None = None) -> DataFrame:
    """Check the rules of a JSON file (the standing ones by default) over flight and taxi tables; return this run's results.

    The run is appended to the ``history`` folder, which keeps every earlier run.
    """
    listed = json.loads(Path(rules or Path(qa.__file__).with_name("quality_rules.json")).read_text())
    names = list(dict.fromkeys(x for r in listed for x in (r["table"], r.get("lookup")) if x))
    tables = dict(zip(names, inputs(spark, data_dir, *names)))
    path = history or f"{run_dir(spark, 'quality_rules_run')}/quality_rule_history"
    now = dt.datetime.now(dt.timezone.utc)
    tagged = qa.tag_run(qa.run_rules(listed, tables), now.strftime("%Y%m%dT%H%M%S.%f"), now.strftime("%Y-%m-%d %H:%M:%S.%f"))
    append_partitions(tagged, path, "run_id")
    return qa.newest_results(read_back(spark, path, f"{qa.CONFIGURED_RESULT_SCHEMA}, run_id string, run_at timestamp"))


def taxi_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that never reach the detail, by reason."""
    (raw,) = inputs(spark, data_dir, "taxi_trips")
    return tx.dropped_rows(raw)


def taxi_repeated_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys carried by more than one raw trip."""
    return tx.repeated_trip_keys(ingest_frame(spark, data_dir))


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys present more than once (they multiply fact rows in every join)."""
    airlines, airports, zones = inputs(spark, data_dir, "airlines", "airports", "taxi_zones")
    return qa.dimension_key_check(
        {
            "dim_airline_info": (fl.airline_dim(airlines), "airline_code"),
            "dim_airport_info": (fl.airport_dim(airports), "airport_code"),
            "dim_taxi_zone": (tx.zone_dim(zones), "location_id"),
        }
    )


# ---------------------------------------------------------------- dashboard and check answers

def taxi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-date trips, amount and amount per trip."""
    return reports.taxi_totals(overview_frame(spark, data_dir))


def taxi_invalid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invalid trips over all dates."""
    return reports.taxi_invalid_rate(quality_frame(spark, data_dir))


def taxi_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and amount per business date."""
    return reports.taxi_daily_series(overview_frame(spark, data_dir))


def latest_zone_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked pickup zones of the newest business date.

    The panel reads its table twice (the newest date, then that date's rows), so
    the small ranking is frozen first and the trips are scanned once.
    """
    shared_dir(spark)
    return reports.latest_zone_leaderboard(zone_top_frame(spark, data_dir).checkpoint())


def zone_leaderboard(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Ranked pickup zones of one business date."""
    return reports.zone_leaderboard(zone_top_frame(spark, data_dir), date)


def taxi_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour over all dates."""
    return reports.taxi_hourly_series(hour_trend_frame(spark, data_dir))


def invalid_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall invalid rate per business date."""
    return reports.invalid_rate_series(quality_frame(spark, data_dir))


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality rule result, by date, rule and target."""
    return reports.rule_report(rules_frame(spark, data_dir))


def first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest business dates with their headline figures."""
    return reports.first_days(overview_frame(spark, data_dir), 10)


def day_by_hour(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Trips and abnormal rate per pickup hour of one business date."""
    return reports.day_by_hour(hour_trend_frame(spark, data_dir), date)


def taxi_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and amounts per business date and payment type, with each type's share of the day."""
    return tx.payment_mix(detail_frame(spark, data_dir))


def taxi_zone_hour_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per business date, pickup hour and pickup zone, written by date."""
    heat = tx.zone_hour_heat(detail_frame(spark, data_dir))
    stored = _publish_dated(spark, heat, "taxi_zone_hour_heat", tx.ZONE_HOUR_SCHEMA)
    return stored.select("biz_date", "pickup_hour", "pickup_location_id", "pickup_borough", "pickup_zone", "trip_cnt")


def taxi_zone_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, distance, duration and amount between every pair of pickup and dropoff zones."""
    return tx.zone_flow(ingest_frame(spark, data_dir))


def taxi_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked as hubs: where taxis end up if they keep following the trips between zones."""
    flow = tx.zone_flow(ingest_frame(spark, data_dir)).select("pickup_location_id", "dropoff_location_id", "trip_cnt")
    ranks = flow_ranks(flow, "pickup_location_id", "dropoff_location_id", "trip_cnt")
    return ranks.toDF("location_id", "trips_out", "trips_in", "hub_score")
