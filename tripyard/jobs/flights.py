"""Runnable flight jobs: each takes a session and the folder holding the raw tables.

Jobs that publish a table write it (whole-table replace for dimensions,
per-date replace for dated tables) below a fresh folder in the shared scratch
area and return what was written, read back.  Dashboard answers are computed
from the raw tables through the same transforms and returned directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import flights as fl
from ..plans import reports
from ..plans.forecast import fit_arrival, forecast_arrival
from ..sources.tables import overwrite_partitions, overwrite_table, read_back
from .common import inputs, run_dir

DASHBOARD_DATE = "2015-01-15"


def _detail(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    (raw,) = inputs(spark, data_dir, "flights")
    return fl.flight_detail(raw if date is None else fl.of_date(raw, date))


def _airline_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = inputs(spark, data_dir, "airlines")
    return fl.airline_dim(raw)


def _airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = inputs(spark, data_dir, "airports")
    return fl.airport_dim(raw)


def _publish_dated(spark: SparkSession, df: DataFrame, name: str, schema: str) -> DataFrame:
    path = f"{run_dir(spark, name)}/{name}"
    overwrite_partitions(df, path, "flight_date")
    return read_back(spark, path, schema)


def _publish_whole(spark: SparkSession, df: DataFrame, name: str, schema: str) -> DataFrame:
    path = f"{run_dir(spark, name)}/{name}"
    overwrite_table(df, path)
    return read_back(spark, path, schema)


# ---------------------------------------------------------------- tables

def airline_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier dimension, replaced whole."""
    return _publish_whole(spark, _airline_dim(spark, data_dir), "dim_airline_info", fl.AIRLINE_DIM_SCHEMA)


def airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension with numeric coordinates, replaced whole."""
    return _publish_whole(spark, _airport_dim(spark, data_dir), "dim_airport_info", fl.AIRPORT_DIM_SCHEMA)


def flight_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flight detail, written by flight date."""
    return _publish_dated(spark, _detail(spark, data_dir), "dwd_flight_detail", fl.FLIGHT_DETAIL_SCHEMA)


def airline_day_stat_frame(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return fl.airline_day_stat(_detail(spark, data_dir, date), _airline_dim(spark, data_dir))


def route_day_stat_frame(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return fl.route_day_stat(_detail(spark, data_dir, date))


def airport_day_stat_frame(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return fl.airport_day_stat(_detail(spark, data_dir, date), _airport_dim(spark, data_dir))


def hour_day_stat_frame(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return fl.hour_day_stat(_detail(spark, data_dir, date))


def airline_day_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily carrier statistics, written by flight date."""
    return _publish_dated(spark, airline_day_stat_frame(spark, data_dir), "dws_airline_day_stat", fl.AIRLINE_DAY_STAT_SCHEMA)


def route_day_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily route statistics, written by flight date."""
    return _publish_dated(spark, route_day_stat_frame(spark, data_dir), "dws_route_day_stat", fl.ROUTE_DAY_STAT_SCHEMA)


def airport_day_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily origin-airport statistics, written by flight date."""
    return _publish_dated(spark, airport_day_stat_frame(spark, data_dir), "dws_airport_day_stat", fl.AIRPORT_DAY_STAT_SCHEMA)


def hour_day_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per scheduled hour, written as the summary and as the hourly trend."""
    stat = hour_day_stat_frame(spark, data_dir)
    folder = run_dir(spark, "hour_day_stat")
    overwrite_partitions(stat, f"{folder}/dws_hour_day_stat", "flight_date")
    written = read_back(spark, f"{folder}/dws_hour_day_stat", fl.HOUR_DAY_STAT_SCHEMA)
    overwrite_partitions(fl.hour_delay_trend(written), f"{folder}/ads_hour_delay_trend", "flight_date")
    return read_back(spark, f"{folder}/ads_hour_delay_trend", fl.HOUR_DAY_STAT_SCHEMA)


def airline_delay_rank_frame(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return fl.airline_delay_rank(airline_day_stat_frame(spark, data_dir, date))


def route_delay_topn_frame(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return fl.route_delay_topn(route_day_stat_frame(spark, data_dir, date))


def airport_delay_topn_frame(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    return fl.airport_delay_topn(airport_day_stat_frame(spark, data_dir, date))


def airline_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top-10 carriers by arrival delay rate, written by flight date."""
    return _publish_dated(spark, airline_delay_rank_frame(spark, data_dir), "ads_airline_delay_rank", fl.AIRLINE_DELAY_RANK_SCHEMA)


def route_delay_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top-10 routes by arrival delay rate, written by flight date."""
    return _publish_dated(spark, route_delay_topn_frame(spark, data_dir), "ads_route_delay_topn", fl.ROUTE_DELAY_TOPN_SCHEMA)


def airport_delay_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top-10 origin airports by departure delay rate, written by flight date."""
    return _publish_dated(spark, airport_delay_topn_frame(spark, data_dir), "ads_airport_delay_topn", fl.AIRPORT_DELAY_TOPN_SCHEMA)


def flight_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight rows dropped or damaged on the way to the detail, by reason."""
    flights, airlines, airports = inputs(spark, data_dir, "flights", "airlines", "airports")
    return fl.flight_reject_report(flights, airlines, airports)


# ---------------------------------------------------------------- dashboard answers

def daily_flight_count(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Number of flights on one date."""
    return reports.daily_flight_count(hour_day_stat_frame(spark, data_dir, date), date)


def daily_arrival_delay_pct(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Share of valid flights arriving late on one date, in percent."""
    return reports.daily_arrival_delay_pct(hour_day_stat_frame(spark, data_dir, date), date)


def hourly_delay_series(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Departure and arrival delay rates in percent per scheduled hour of one date."""
    return reports.hourly_delay_series(hour_day_stat_frame(spark, data_dir, date), date)


def airline_leaderboard(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Ranked carriers with the worst arrival delay rate on one date."""
    return reports.airline_leaderboard(airline_delay_rank_frame(spark, data_dir, date), date)


def route_leaderboard(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Ranked routes with the worst arrival delay rate on one date."""
    return reports.route_leaderboard(route_delay_topn_frame(spark, data_dir, date), date)


def airport_leaderboard(spark: SparkSession, data_dir: str, date: str = DASHBOARD_DATE) -> DataFrame:
    """Ranked origin airports with the worst departure delay rate on one date."""
    return reports.airport_leaderboard(airport_delay_topn_frame(spark, data_dir, date), date)


def flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight date in the hourly trend, newest first."""
    return reports.flight_dates(hour_day_stat_frame(spark, data_dir))


# ---------------------------------------------------------------- serving export

# Tables copied to the serving database, with the flight date stored as a DATE.
SERVING_TABLES = ["ads_airline_delay_rank", "ads_route_delay_topn", "ads_airport_delay_topn", "ads_hour_delay_trend"]
# Session settings naming the serving database; user, password and driver go in
# ``spark.tripyard.serving.<property>`` entries.
SERVING_URL_CONF = "spark.tripyard.serving.url"
SERVING_PROPERTY_PREFIX = "spark.tripyard.serving."
# Without a configured database the export goes to an embedded, in-process
# Derby database (no server, visible only to this Spark driver process).
EMBEDDED_SERVING_URL = "jdbc:derby:memory:tripyard_serving;create=true"


def serving_target(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """JDBC URL and connection properties of the serving database, from the session settings."""
    url = spark.conf.get(SERVING_URL_CONF, None)
    props = {}
    for key, value in spark.sparkContext.getConf().getAll():
        if key.startswith(SERVING_PROPERTY_PREFIX) and key != SERVING_URL_CONF:
            props[key[len(SERVING_PROPERTY_PREFIX):]] = value
    if not url:
        return EMBEDDED_SERVING_URL, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return url, props


def export_serving_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> DataFrame:
    """Empty each serving table and load it (flight date as DATE); return rows held per table."""
    from pyspark.sql import functions as F

    from ..sources.sinks import export_jdbc, read_jdbc
    from ..sources.tables import table_row_counts

    for name, df in tables.items():
        export_jdbc(df.withColumn("flight_date", F.try_to_date(F.col("flight_date"), "yyyy-MM-dd")), url, name, properties)
    return table_row_counts({name: read_jdbc(spark, url, name, properties) for name in tables})


def flight_ads_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four flight dashboard tables into the serving database, replacing their contents."""
    url, props = serving_target(spark)
    tables = {
        "ads_airline_delay_rank": airline_delay_rank_frame(spark, data_dir),
        "ads_route_delay_topn": route_delay_topn_frame(spark, data_dir),
        "ads_airport_delay_topn": airport_delay_topn_frame(spark, data_dir),
        "ads_hour_delay_trend": fl.hour_delay_trend(hour_day_stat_frame(spark, data_dir)),
    }
    return export_serving_tables(spark, tables, url, props)


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier and date by cause, with the share cancelled."""
    return fl.cancellation_reasons(_detail(spark, data_dir))


def flight_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes per carrier and date by recorded cause, with each cause's share."""
    return fl.delay_causes(_detail(spark, data_dir))


def flight_rotation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an aircraft's late arrival makes its next departure late, per carrier and date."""
    return fl.rotation_delay(_detail(spark, data_dir))


def flight_missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections between a carrier's flights at each airport, and how many broke through cancellations or delays."""
    return fl.missed_connections(_detail(spark, data_dir))


def flight_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile arrival delay per carrier, day and month, from one stored summary per carrier and day."""
    path = f"{run_dir(spark, 'flight_delay_spread')}/flight_delay_spread"
    overwrite_table(fl.delay_spread(_detail(spark, data_dir)), path)
    return fl.delay_quantiles(read_back(spark, path, "airline_code string, flight_date string, n bigint, spread binary"))


def flight_arrival_forecast(spark: SparkSession, data_dir: str, first_date: str = "2015-01-25") -> DataFrame:
    """Arrival delay of every flight from ``first_date`` on as forecast at take-off, learned from earlier flights."""
    detail = _detail(spark, data_dir)
    return forecast_arrival(detail.where(F.col("flight_date") >= first_date), fit_arrival(detail.where(F.col("flight_date") < first_date)))
