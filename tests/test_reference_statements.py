"""Every job that has a DuckDB reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from tripyard.jobs import bikes, flights, taxi, warehouse
from tripyard.plans.sql import available, reference_sql

from .conftest import duckdb_rows, normalized

JOBS = {
    "airline_dim": flights.airline_dim,
    "airport_dim": flights.airport_dim,
    "flight_detail": flights.flight_detail,
    "airline_day_stat": flights.airline_day_stat,
    "route_day_stat": flights.route_day_stat,
    "airport_day_stat": flights.airport_day_stat,
    "hour_day_stat": flights.hour_day_stat,
    "airline_delay_rank": flights.airline_delay_rank,
    "route_delay_topn": flights.route_delay_topn,
    "airport_delay_topn": flights.airport_delay_topn,
    "flight_reject_report": flights.flight_reject_report,
    "daily_flight_count": flights.daily_flight_count,
    "daily_arrival_delay_pct": flights.daily_arrival_delay_pct,
    "hourly_delay_series": flights.hourly_delay_series,
    "airline_leaderboard": flights.airline_leaderboard,
    "route_leaderboard": flights.route_leaderboard,
    "airport_leaderboard": flights.airport_leaderboard,
    "flight_dates": flights.flight_dates,
    "flight_ads_export": flights.flight_ads_export,
    "cancellation_reasons": flights.cancellation_reasons,
    "taxi_trip_ingest": taxi.taxi_trip_ingest,
    "zone_dim": taxi.zone_dim,
    "taxi_trip_detail": taxi.taxi_trip_detail,
    "taxi_daily_overview": taxi.taxi_daily_overview,
    "pickup_zone_day_stat": taxi.pickup_zone_day_stat,
    "pickup_zone_top10": taxi.pickup_zone_top10,
    "pickup_hour_trend": taxi.pickup_hour_trend,
    "taxi_dropped_rows": taxi.taxi_dropped_rows,
    "taxi_repeated_trip_keys": taxi.taxi_repeated_trip_keys,
    "taxi_totals": taxi.taxi_totals,
    "taxi_invalid_rate": taxi.taxi_invalid_rate,
    "taxi_daily_series": taxi.taxi_daily_series,
    "latest_zone_leaderboard": taxi.latest_zone_leaderboard,
    "zone_leaderboard": taxi.zone_leaderboard,
    "taxi_hourly_series": taxi.taxi_hourly_series,
    "invalid_rate_series": taxi.invalid_rate_series,
    "rule_report": taxi.rule_report,
    "first_days": taxi.first_days,
    "day_by_hour": taxi.day_by_hour,
    "taxi_payment_mix": taxi.taxi_payment_mix,
    "taxi_quality_overview": taxi.taxi_quality_overview,
    "taxi_quality_rule_results": taxi.taxi_quality_rule_results,
    "not_null_check": taxi.not_null_check,
    "row_count_fluctuation": taxi.row_count_fluctuation,
    "row_count_anomaly": taxi.row_count_anomaly,
    "taxi_quality_by_area": taxi.taxi_quality_by_area,
    "quality_run_history": taxi.quality_run_history,
    "dimension_key_check": taxi.dimension_key_check,
    "flight_batch_build": warehouse.flight_batch_build,
    "taxi_batch_build": warehouse.taxi_batch_build,
    "taxi_date_backfill": warehouse.taxi_date_backfill,
    "taxi_rebuild_by_date": warehouse.taxi_rebuild_by_date,
    "bike_event_decode": bikes.bike_event_decode,
    "bike_message_quarantine": bikes.bike_message_quarantine,
    "bike_trip_detail": bikes.bike_trip_detail,
    "bike_trip_counts_1m": bikes.bike_trip_counts_1m,
    "bike_start_heat_5m": bikes.bike_start_heat_5m,
    "bike_end_heat_5m": bikes.bike_end_heat_5m,
    "bike_late_event_audit": bikes.bike_late_event_audit,
    "earliest_events": bikes.earliest_events,
    "rebase_events": bikes.rebase_events,
    "bike_event_republish": bikes.bike_event_republish,
    "latest_bike_kpis": bikes.latest_bike_kpis,
    "bike_trip_series": bikes.bike_trip_series,
    "latest_heat_points": bikes.latest_heat_points,
    "latest_top_grids": bikes.latest_top_grids,
    "bike_company_day_stat": bikes.bike_company_day_stat,
    "bike_grid_balance": bikes.bike_grid_balance,
    "flight_delay_causes": flights.flight_delay_causes,
    "flight_rotation_delay": flights.flight_rotation_delay,
    "taxi_zone_flow": taxi.taxi_zone_flow,
    "taxi_zone_hour_heat": taxi.taxi_zone_hour_heat,
}

# The date-by-date rebuild runs one warehouse pass per date; test_builds.py compares it with a full load.
NAMES = sorted(set(available()) - {"taxi_rebuild_by_date"})


def test_every_statement_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_statement(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    df = JOBS[name](spark, path)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(path, reference_sql(name))
    assert df.columns == cols
    assert normalized(got) == normalized(expected)
