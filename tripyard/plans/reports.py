"""Dashboard and check queries over the published (ADS) tables.

Each function takes the table a dashboard panel reads and returns the rows the
panel shows.  Percentages multiply the stored, already rounded rates, so a
panel always agrees with the table it reads.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, rounded_mean, rounded_ratio_double, rounded_sum
from ..functions.text import hour_start, midnight
from ..operators.relational import last_non_null, latest_slice


def _pct(rate_col: str):
    """A stored decimal rate times 100, as a double (exact decimal product, then converted)."""
    return (F.col(rate_col) * F.lit(100)).cast("double")


# ---------------------------------------------------------------- flight panels

def daily_flight_count(trend: DataFrame, date: str) -> DataFrame:
    """Flights on one date: the sum of hourly counts (NULL hour included); NULL when the date is absent."""
    return trend.where(F.col("flight_date") == F.lit(date)).agg(F.sum("flight_cnt").cast("long").alias("daily_flight_cnt"))


def daily_arrival_delay_pct(trend: DataFrame, date: str) -> DataFrame:
    """Late arrivals over valid flights on one date, in percent to 2 places; NULL on a zero divisor."""
    day = trend.where(F.col("flight_date") == F.lit(date)).agg(
        F.sum("arrival_delay_cnt").alias("_late"), F.sum("valid_flight_cnt").alias("_valid")
    )
    return day.select(rounded_ratio_double(F.col("_late") * F.lit(100), F.col("_valid"), 2).alias("arrival_delay_pct"))


def hourly_delay_series(trend: DataFrame, date: str) -> DataFrame:
    """Per scheduled hour of one date: the hour's start time and both delay rates in percent."""
    day = trend.where(F.col("flight_date") == F.lit(date))
    return day.orderBy(F.asc_nulls_last("scheduled_departure_hour")).select(
        hour_start(F.col("flight_date"), F.col("scheduled_departure_hour")).alias("time"),
        _pct("departure_delay_rate").alias("departure_delay_pct"),
        _pct("arrival_delay_rate").alias("arrival_delay_pct"),
    )


def airline_leaderboard(rank: DataFrame, date: str, n: int = 10) -> DataFrame:
    """Ranked carriers of one date: rank, carrier name and arrival delay rate in percent."""
    return (
        rank.where(F.col("flight_date") == F.lit(date))
        .orderBy("rank_no")
        .limit(n)
        .select("rank_no", F.col("airline_name").alias("airline"), _pct("arrival_delay_rate").alias("arrival_delay_pct"))
    )


def route_leaderboard(rank: DataFrame, date: str, n: int = 10) -> DataFrame:
    """Ranked routes of one date with their counts and arrival delay rate in percent."""
    return (
        rank.where(F.col("flight_date") == F.lit(date))
        .orderBy("rank_no")
        .limit(n)
        .select(
            "rank_no", "route_code", "origin_airport", "destination_airport", "flight_cnt",
            "arrival_delay_cnt", _pct("arrival_delay_rate").alias("arrival_delay_pct"),
        )
    )


def airport_leaderboard(rank: DataFrame, date: str, n: int = 10) -> DataFrame:
    """Ranked origin airports of one date, labelled ``CODE City`` (NULL without a city)."""
    return (
        rank.where(F.col("flight_date") == F.lit(date))
        .orderBy("rank_no")
        .limit(n)
        .select(
            "rank_no",
            F.concat(F.col("airport_code"), F.lit(" "), F.col("city")).alias("airport"),
            _pct("departure_delay_rate").alias("departure_delay_pct"),
        )
    )


DASHBOARD_SCHEMA = "flight_date string, panel string, position int, code string, label string, value double"


def flight_dashboard(trend: DataFrame, airlines: DataFrame, routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Every panel of the flight dashboard for every date, one row per date, panel and position.

    Takes the published hourly trend and the three published rankings.  Single
    figures stand at position 1, hourly rates at their scheduled hour, ranked
    rows at their rank.  Rows without a flight date belong to no panel.
    """
    none = F.lit(None).cast("string")

    def rows(df: DataFrame, panel: str, position, code, label, value) -> DataFrame:
        return df.where(F.col("flight_date").isNotNull()).select(
            "flight_date", F.lit(panel).alias("panel"), position.cast("int").alias("position"),
            code.alias("code"), label.alias("label"), value.cast("double").alias("value"),
        )

    days = trend.groupBy("flight_date").agg(
        F.sum("flight_cnt").alias("_flights"), F.sum("arrival_delay_cnt").alias("_late"), F.sum("valid_flight_cnt").alias("_valid")
    )
    hour, rank = F.col("scheduled_departure_hour"), F.col("rank_no")
    late_pct = rounded_ratio_double(F.col("_late") * F.lit(100), F.col("_valid"), 2)
    city = F.concat(F.col("airport_code"), F.lit(" "), F.col("city"))
    panels = [
        rows(days, "flights", F.lit(1), none, none, F.col("_flights")),
        rows(days, "arrival_delay_pct", F.lit(1), none, none, late_pct),
        rows(trend, "hour_departure", hour, none, none, _pct("departure_delay_rate")),
        rows(trend, "hour_arrival", hour, none, none, _pct("arrival_delay_rate")),
        rows(airlines, "airline", rank, F.col("airline_code"), F.col("airline_name"), _pct("arrival_delay_rate")),
        rows(routes, "route", rank, F.col("route_code"), F.col("route_code"), _pct("arrival_delay_rate")),
        rows(airports, "airport", rank, F.col("airport_code"), city, _pct("departure_delay_rate")),
    ]
    out = panels[0]
    for panel in panels[1:]:
        out = out.unionByName(panel)
    return out


def flight_dates(trend: DataFrame) -> DataFrame:
    """Distinct flight dates, newest first; a NULL date comes last."""
    return trend.select("flight_date").distinct().orderBy(F.desc_nulls_last("flight_date"))


# ---------------------------------------------------------------- taxi panels

def taxi_totals(overview: DataFrame) -> DataFrame:
    """All-date totals: trips, amount (2 places) and amount per trip (2 places, NULL without trips)."""
    sums = overview.agg(
        F.sum("trip_cnt").cast("long").alias("total_trips"),
        exact_sum("total_amount").alias("_amount"),
    )
    return sums.select(
        "total_trips",
        rounded_sum("_amount", 2).alias("total_amount"),
        rounded_mean("_amount", 2, F.col("total_trips")).alias("avg_amount_per_trip"),
    )


def taxi_invalid_rate(quality: DataFrame) -> DataFrame:
    """Share of invalid trips over all dates, a true division to 4 places; NULL without trips."""
    sums = quality.agg(F.sum("invalid_trip_cnt").alias("_bad"), F.sum("total_trip_cnt").alias("_all"))
    return sums.select(rounded_ratio_double(F.col("_bad"), F.col("_all"), 4).alias("overall_invalid_rate"))


def taxi_daily_series(overview: DataFrame) -> DataFrame:
    """Trips and amount per business date, in date order."""
    return overview.orderBy("biz_date").select(midnight("biz_date").alias("time"), "trip_cnt", "total_amount")


def latest_zone_leaderboard(top: DataFrame) -> DataFrame:
    """The ranked pickup zones of the newest business date present."""
    return latest_slice(top, "biz_date").orderBy("rank_no").select("rank_no", "pickup_zone", "trip_cnt")


def zone_leaderboard(top: DataFrame, date) -> DataFrame:
    """The ranked pickup zones of one business date."""
    return (
        top.where(F.col("biz_date") == F.lit(date).cast("date"))
        .orderBy("rank_no")
        .select("rank_no", "pickup_borough", "pickup_zone", "trip_cnt", "total_amount")
    )


def taxi_hourly_series(trend: DataFrame) -> DataFrame:
    """Trips per pickup hour over all dates, in time order; empty hours are not filled."""
    t = hour_start(F.col("biz_date"), F.col("pickup_hour"))
    return trend.select(t.alias("time"), "trip_cnt").orderBy("time")


def invalid_rate_series(quality: DataFrame) -> DataFrame:
    """Overall invalid rate per business date, in date order."""
    return quality.orderBy("biz_date").select(midnight("biz_date").alias("time"), "overall_invalid_rate")


def rule_report(results: DataFrame, date=None) -> DataFrame:
    """Every quality rule result (one date or all), by date, rule and target."""
    rows = results if date is None else results.where(F.col("biz_date") == F.lit(date).cast("date"))
    return rows.orderBy("biz_date", "rule_name", "rule_target").select(
        "biz_date", "rule_name", "rule_target", "check_status", "failed_count", "total_count", "failed_rate"
    )


def first_days(overview: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest business dates with trip, valid trip, amount and abnormal-rate figures."""
    return (
        overview.orderBy("biz_date")
        .limit(n)
        .select("biz_date", "trip_cnt", "valid_trip_cnt", "total_amount", "abnormal_rate")
    )


def day_by_hour(trend: DataFrame, date) -> DataFrame:
    """Trips and abnormal rate for each pickup hour of one business date."""
    return (
        trend.where(F.col("biz_date") == F.lit(date).cast("date"))
        .orderBy("pickup_hour")
        .limit(24)
        .select("biz_date", "pickup_hour", "trip_cnt", "abnormal_rate")
    )


# ---------------------------------------------------------------- bike panels

def latest_bike_kpis(counts: DataFrame) -> DataFrame:
    """The newest non-NULL trip count, distinct riders and mean duration, each found separately."""
    return counts.agg(
        last_non_null("trip_cnt", "window_start").alias("trip_cnt"),
        last_non_null("uv", "window_start").alias("uv"),
        last_non_null("avg_duration_sec", "window_start").alias("avg_duration_sec"),
    )


def bike_trip_series(counts: DataFrame) -> DataFrame:
    """Per-minute trip count, distinct riders and mean duration in time order."""
    return counts.orderBy("window_start").select(
        F.col("window_start").alias("time"), "trip_cnt", "uv", "avg_duration_sec"
    )


def _busiest(heat: DataFrame, side: str, grid_col: str, n: int, cols) -> DataFrame:
    latest = latest_slice(heat, "window_start")
    ranked = latest.orderBy(F.desc("trip_cnt"), F.asc(grid_col)).limit(n)
    return ranked.select(F.lit(side).alias("side"), F.col(grid_col).alias("grid"), *cols)


def latest_heat_points(start_heat: DataFrame, end_heat: DataFrame, n: int = 500) -> DataFrame:
    """Map points of the newest five-minute window: the ``n`` busiest cells per side."""
    cols = [F.col("center_lat").alias("latitude"), F.col("center_lng").alias("longitude"), F.col("trip_cnt")]
    return _busiest(start_heat, "start", "start_grid", n, cols).unionByName(
        _busiest(end_heat, "end", "end_grid", n, cols)
    )


def latest_top_grids(start_heat: DataFrame, end_heat: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest cells of the newest five-minute window per side, with distinct riders."""
    cols = [F.col("trip_cnt"), F.col("uv")]
    return _busiest(start_heat, "start", "start_grid", n, cols).unionByName(
        _busiest(end_heat, "end", "end_grid", n, cols)
    )
