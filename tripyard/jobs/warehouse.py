"""Whole warehouse builds: every layer of the flight or taxi warehouse in one session.

A build reads the raw inputs, writes each layer as Parquet below ``location``
(one folder per table) and reads each written layer back for the next one, so
the detail is scanned from storage once per downstream table rather than
recomputed from raw text.  Dimensions are replaced whole; dated tables are
written with dynamic partition overwrite, so a rerun replaces exactly the
dates it produces and a single-date run leaves every other date untouched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.differences import differing_dates, row_differences
from ..operators.relational import for_date
from ..plans import flights as fl
from ..plans import quality as qa
from ..plans import reports
from ..plans import taxi as tx
from ..functions import schema_names
from ..session import new_run_dir, shared_dir, use_utc
from ..sources.files import read_lookup_csv, read_raw_csv, read_raw_parquet
from ..sources.tables import (
    add_partition,
    empty_like,
    insert_partitions,
    overwrite_partitions,
    path_exists,
    overwrite_table,
    read_back,
    register_tables,
    table_row_counts,
)
from .common import inputs, run_dir

# Flight tables: name -> (schema, partition column or None), in build order.
FLIGHT_TABLES = {
    "dim_airline_info": (fl.AIRLINE_DIM_SCHEMA, None),
    "dim_airport_info": (fl.AIRPORT_DIM_SCHEMA, None),
    "dwd_flight_detail": (fl.FLIGHT_DETAIL_SCHEMA, "flight_date"),
    "dws_airline_day_stat": (fl.AIRLINE_DAY_STAT_SCHEMA, "flight_date"),
    "dws_route_day_stat": (fl.ROUTE_DAY_STAT_SCHEMA, "flight_date"),
    "dws_airport_day_stat": (fl.AIRPORT_DAY_STAT_SCHEMA, "flight_date"),
    "dws_hour_day_stat": (fl.HOUR_DAY_STAT_SCHEMA, "flight_date"),
    "ads_airline_delay_rank": (fl.AIRLINE_DELAY_RANK_SCHEMA, "flight_date"),
    "ads_route_delay_topn": (fl.ROUTE_DELAY_TOPN_SCHEMA, "flight_date"),
    "ads_airport_delay_topn": (fl.AIRPORT_DELAY_TOPN_SCHEMA, "flight_date"),
    "ads_hour_delay_trend": (fl.HOUR_DAY_STAT_SCHEMA, "flight_date"),
}

# Taxi tables in build order; business tables come before the quality tables.
TAXI_TABLES = {
    "ods_yellow_taxi_trip": (tx.TRIP_INGEST_SCHEMA, "biz_date"),
    "ods_taxi_zone": (tx.ZONE_ODS_SCHEMA, None),
    "dim_taxi_zone": (tx.ZONE_DIM_SCHEMA, None),
    "dwd_taxi_trip_detail": (tx.TRIP_DETAIL_SCHEMA, "biz_date"),
    "dws_taxi_day_stat": (tx.DAY_STAT_SCHEMA, "biz_date"),
    "dws_pickup_zone_day_stat": (tx.ZONE_DAY_STAT_SCHEMA, "biz_date"),
    "dws_pickup_hour_stat": (tx.HOUR_STAT_SCHEMA, "biz_date"),
    "ads_taxi_daily_overview": (tx.DAILY_OVERVIEW_SCHEMA, "biz_date"),
    "ads_pickup_zone_top10": (tx.ZONE_TOP10_SCHEMA, "biz_date"),
    "ads_pickup_hour_trend": (tx.HOUR_TREND_SCHEMA, "biz_date"),
    "ads_taxi_quality_overview": (qa.QUALITY_OVERVIEW_SCHEMA, "biz_date"),
    "ads_taxi_quality_rule_result": (qa.RULE_RESULT_SCHEMA, "biz_date"),
}


class Tables:
    """Parquet tables below one folder, optionally registered in a catalog database."""

    def __init__(self, spark: SparkSession, location: str, specs: dict, database: str | None = None):
        self.spark, self.location, self.specs, self.database = spark, location.rstrip("/"), specs, database
        if database:
            register_tables(spark, database, self.location, specs)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, name: str, df: DataFrame, day: _dt.date | None = None) -> None:
        """Write table ``name``: replaced whole, or by date for dated tables.

        With ``day``, exactly that date is replaced, also by nothing.
        """
        schema, part = self.specs[name]
        ordered = df.select(*schema_names(schema))
        if part is None:
            overwrite_table(ordered, self.path(name))
        elif day is not None:
            overwrite_table(for_date(ordered, part, day).drop(part), f"{self.path(name)}/{part}={day.isoformat()}")
            if self.database:
                add_partition(self.spark, self.database, name, part, day.isoformat())
        elif self.database:
            insert_partitions(ordered, self.database, name)
        else:
            overwrite_partitions(ordered, self.path(name), part)

    def read(self, name: str) -> DataFrame:
        return read_back(self.spark, self.path(name), self.specs[name][0])

    def read_date(self, name: str, day: _dt.date) -> DataFrame:
        """One date partition of a dated table, listing only that partition's folder."""
        schema, part = self.specs[name]
        folder = f"{self.path(name)}/{part}={day.isoformat()}"
        if not path_exists(self.spark, folder):
            return empty_like(self.spark, schema)
        df = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(folder)
        return df.select(*schema_names(schema))


# ---------------------------------------------------------------- flight

def build_flight_tables(
    spark: SparkSession, flights_raw: DataFrame, airlines_raw: DataFrame, airports_raw: DataFrame,
    location: str, database: str | None = None,
) -> DataFrame:
    """Rebuild every flight table from raw text and return ``(table_name, cnt)`` per table.

    There is no date argument: every date present is rebuilt, and a rerun
    leaves every table unchanged.
    """
    t = Tables(spark, location, FLIGHT_TABLES, database)
    t.write("dim_airline_info", fl.airline_dim(airlines_raw))
    t.write("dim_airport_info", fl.airport_dim(airports_raw))
    t.write("dwd_flight_detail", fl.flight_detail(flights_raw))
    detail, airlines, airports = t.read("dwd_flight_detail"), t.read("dim_airline_info"), t.read("dim_airport_info")
    t.write("dws_airline_day_stat", fl.airline_day_stat(detail, airlines))
    t.write("dws_route_day_stat", fl.route_day_stat(detail))
    t.write("dws_airport_day_stat", fl.airport_day_stat(detail, airports))
    t.write("dws_hour_day_stat", fl.hour_day_stat(detail))
    t.write("ads_airline_delay_rank", fl.airline_delay_rank(t.read("dws_airline_day_stat")))
    t.write("ads_route_delay_topn", fl.route_delay_topn(t.read("dws_route_day_stat")))
    t.write("ads_airport_delay_topn", fl.airport_delay_topn(t.read("dws_airport_day_stat")))
    t.write("ads_hour_delay_trend", fl.hour_delay_trend(t.read("dws_hour_day_stat")))
    return table_row_counts({name: t.read(name) for name in FLIGHT_TABLES})


# ---------------------------------------------------------------- taxi

def parse_biz_date(value) -> _dt.date | None:
    """A business date argument: None or ``'__ALL__'`` for all dates, else a real calendar date.

    An impossible date such as ``2025-02-30`` raises ``ValueError`` before
    anything is written.
    """
    if value is None or value == "__ALL__":
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def write_taxi_layers(t: Tables, write: Callable[[str, DataFrame], None], scoped: Callable[[str], DataFrame]) -> None:
    """Every layer above the raw copy, for the dates that ``scoped`` reads and ``write`` replaces.

    One scan of the detail feeds all summaries and quality tables: they are made of one
    rollup by date, hour and zone, which is frozen first.
    """
    write("dwd_taxi_trip_detail", tx.taxi_detail(scoped("ods_yellow_taxi_trip"), t.read("dim_taxi_zone")))
    shared_dir(t.spark)
    rollup = qa.rollup_with_rules(scoped("dwd_taxi_trip_detail")).checkpoint()
    for name, summary in tx.summaries(rollup).items():
        write(name, summary)
    write("ads_taxi_daily_overview", tx.taxi_daily_overview(scoped("dws_taxi_day_stat")))
    write("ads_pickup_zone_top10", tx.pickup_zone_top10(scoped("dws_pickup_zone_day_stat")))
    write("ads_pickup_hour_trend", tx.pickup_hour_trend(scoped("dws_pickup_hour_stat")))
    by_date = tx.merged_parts(rollup, "biz_date")
    write("ads_taxi_quality_overview", qa.overview_from_rollup(by_date))
    write("ads_taxi_quality_rule_result", qa.rule_results_from_rollup(by_date))


def build_taxi_tables(
    spark: SparkSession, trips_raw: DataFrame, zones_raw: DataFrame, location: str,
    biz_date=None, database: str | None = None,
) -> DataFrame:
    """Load every taxi layer for all dates, or rebuild one business date through every layer.

    Returns ``(table_name, cnt)``: for a full load, every table's row count;
    for one date, the rows each dated table holds for that date after the run.
    Zone tables are always replaced whole.  A date with source rows is replaced
    in every dated table, also where a layer comes out empty; a date without
    any writes nothing and leaves its older rows in place.
    """
    day = parse_biz_date(biz_date)
    use_utc(spark)
    t = Tables(spark, location, TAXI_TABLES, database)

    def scoped(name: str) -> DataFrame:
        return t.read(name) if day is None else t.read_date(name, day)

    t.write("ods_taxi_zone", tx.zone_ods(zones_raw))
    t.write("dim_taxi_zone", tx.zone_dim(zones_raw))
    dated = [n for n, (_, part) in TAXI_TABLES.items() if part is not None]
    trips = tx.taxi_ingest(trips_raw, day)
    if day is not None and trips.isEmpty():
        return table_row_counts({name: scoped(name) for name in dated})

    def write(name: str, df: DataFrame) -> None:
        t.write(name, df, day)

    write("ods_yellow_taxi_trip", trips)
    write_taxi_layers(t, write, scoped)
    if day is None:
        return table_row_counts({name: t.read(name) for name in TAXI_TABLES})
    return table_row_counts({name: scoped(name) for name in dated})


def taxi_build_differences(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Per dated taxi table and business date on which the builds at ``old`` and ``new`` differ: rows, and rows of one alone.

    The small day summaries tell first on which dates the number of trips changed.  The
    larger tables differ there too, so those dates are compared in one scan.
    """
    before, after = (Tables(spark, location, TAXI_TABLES) for location in (old, new))
    trips = [build.read("dws_taxi_day_stat").select("biz_date", "trip_cnt") for build in (before, after)]
    changed = [r["_day"] for r in differing_dates(*trips, "biz_date").collect()]
    out = None
    for name in [n for n, (_, part) in TAXI_TABLES.items() if part is not None]:
        apart = row_differences(before.read(name), after.read(name), "biz_date", changed).select(F.lit(name).alias("table_name"), "*")
        out = apart if out is None else out.unionByName(apart)
    return out


def pickup_dates(trips: DataFrame) -> list[_dt.date]:
    """Distinct UTC pickup dates present in ingested trips (one row per calendar day)."""
    rows = trips.select("biz_date").distinct().collect()
    return sorted(r["biz_date"] for r in rows)


def rebuild_taxi_by_date(spark: SparkSession, trips_raw: DataFrame, zones_raw: DataFrame, location: str) -> DataFrame:
    """Rebuild the taxi warehouse one date-scoped run per pickup date; return the daily overview.

    The end state equals a single full load, because each run replaces exactly
    its own date's partitions in every dated table and reads back only those
    partition folders.  The raw trips are first dealt out by date, in a folder
    of this run, so that a date's run reads that date's trips and not all.
    """
    use_utc(spark)
    folder = new_run_dir(spark, "taxi_trips_by_date")
    by_date = Tables(spark, folder, {"trips": TAXI_TABLES["ods_yellow_taxi_trip"]})
    by_date.write("trips", tx.taxi_ingest(trips_raw))
    for day in pickup_dates(by_date.read("trips")):
        build_taxi_tables(spark, by_date.read_date("trips", day), zones_raw, location, day)
    return read_back(spark, f"{location.rstrip('/')}/ads_taxi_daily_overview", tx.DAILY_OVERVIEW_SCHEMA)


# ---------------------------------------------------------------- runnable jobs

def build_from_files(
    spark: SparkSession, flights: str, airlines: str, airports: str, trips: str, zones: str, location: str,
) -> DataFrame:
    """Build every flight and taxi table from landed files; return ``(table_name, cnt)`` per table.

    Flight, carrier and airport files are comma-separated text with a header
    line, every field kept as text and an empty field as ``''``.  The zone file
    has a header and inferred types, an empty field being NULL.  Trips are
    Parquet with their own types.  Each argument is a file or a folder of files.
    """
    use_utc(spark)
    location = location.rstrip("/")
    flight_counts = build_flight_tables(
        spark,
        read_raw_csv(spark, flights, fl.RAW_FLIGHT_COLUMNS),
        read_raw_csv(spark, airlines, fl.RAW_AIRLINE_COLUMNS),
        read_raw_csv(spark, airports, fl.RAW_AIRPORT_COLUMNS),
        f"{location}/flight",
    )
    taxi_counts = build_taxi_tables(spark, read_raw_parquet(spark, trips), read_lookup_csv(spark, zones), f"{location}/taxi")
    return flight_counts.unionByName(taxi_counts)


def _database(location: str, prefix: str) -> str:
    """A catalog database name unique to one build folder."""
    return f"{prefix}_{location.rstrip('/').rsplit('-', 1)[-1]}"


def flight_batch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every flight table from the raw tables in ``data_dir``; return row counts."""
    flights, airlines, airports = inputs(spark, data_dir, "flights", "airlines", "airports")
    location = run_dir(spark, "flight_warehouse")
    return build_flight_tables(spark, flights, airlines, airports, location, _database(location, "flight_dw"))


def flight_dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flight tables, then answer every dashboard panel for every date from them."""
    flights, airlines, airports = inputs(spark, data_dir, "flights", "airlines", "airports")
    location = run_dir(spark, "flight_warehouse")
    build_flight_tables(spark, flights, airlines, airports, location)
    published = Tables(spark, location, FLIGHT_TABLES)
    return reports.flight_dashboard(*[
        published.read(name)
        for name in ("ads_hour_delay_trend", "ads_airline_delay_rank", "ads_route_delay_topn", "ads_airport_delay_topn")
    ])


def taxi_batch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full taxi load from the raw tables in ``data_dir``; return row counts."""
    trips, zones = inputs(spark, data_dir, "taxi_trips", "taxi_zones")
    location = run_dir(spark, "taxi_warehouse")
    return build_taxi_tables(spark, trips, zones, location, None, _database(location, "taxi_dw"))


def taxi_date_backfill(spark: SparkSession, data_dir: str, biz_date: str = "2025-01-15") -> DataFrame:
    """Full load, then a rebuild of one business date; return that date's rows per dated table."""
    trips, zones = inputs(spark, data_dir, "taxi_trips", "taxi_zones")
    day = parse_biz_date(biz_date)
    location = run_dir(spark, "taxi_warehouse")
    database = _database(location, "taxi_dw")
    build_taxi_tables(spark, trips, zones, location, None, database)
    return build_taxi_tables(spark, trips, zones, location, day, database)


def taxi_rebuild_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-by-date rebuild over every pickup date present; return the daily overview."""
    trips, zones = inputs(spark, data_dir, "taxi_trips", "taxi_zones")
    return rebuild_taxi_by_date(spark, trips, zones, run_dir(spark, "taxi_warehouse"))
