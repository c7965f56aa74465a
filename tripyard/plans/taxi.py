"""Taxi trip warehouse: raw monthly trips and the zone lookup to detail, daily summaries and rankings.

Layering: raw trips tagged with a business date (ODS) -> zone dimension (DIM)
-> one cleaned row per trip and zone match, with a trip key and three validity
flags (DWD) -> per-date, per-zone and per-hour summaries (DWS) -> dashboard
tables with the abnormal rate and the daily top-10 pickup zones (ADS).

Invalid trips are flagged, never dropped, and every sum and mean includes
them.  Money, distance and duration figures are summed exactly on the decimal
values as written (fixed-point longs), then rounded half away from zero, so the
results do not depend on the order Spark adds rows in.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import schema_names
from ..functions.numeric import exact_sum, merged_sum, rate_or_zero, rounded_mean, rounded_ratio_double, rounded_sum
from ..functions.text import double_text, second_text
from ..operators.relational import fits_broadcast, stack_rows, top_n

RAW_TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]
RAW_TRIP_TYPES = {
    "VendorID": "bigint", "tpep_pickup_datetime": "timestamp", "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "double", "trip_distance": "double", "RatecodeID": "double",
    "store_and_fwd_flag": "string", "PULocationID": "bigint", "DOLocationID": "bigint",
    "payment_type": "bigint", "fare_amount": "double", "extra": "double", "mta_tax": "double",
    "tip_amount": "double", "tolls_amount": "double", "improvement_surcharge": "double",
    "total_amount": "double", "congestion_surcharge": "double", "Airport_fee": "double",
    "cbd_congestion_fee": "double",
}

TRIP_INGEST_SCHEMA = ", ".join(f"{c} {RAW_TRIP_TYPES[c]}" for c in RAW_TRIP_COLUMNS) + ", biz_date date"
ZONE_ODS_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"
ZONE_DIM_SCHEMA = "location_id bigint, borough string, zone string, service_zone string"
TRIP_DETAIL_SCHEMA = (
    "trip_id string, vendor_id bigint, pickup_time timestamp, dropoff_time timestamp, biz_date date, "
    "pickup_hour int, pickup_location_id bigint, dropoff_location_id bigint, pickup_borough string, "
    "pickup_zone string, dropoff_borough string, dropoff_zone string, passenger_count double, "
    "trip_distance double, trip_duration_sec bigint, fare_amount double, total_amount double, "
    "payment_type bigint, is_valid_amount int, is_valid_distance int, is_valid_location int"
)
DAY_STAT_SCHEMA = (
    "biz_date date, trip_cnt bigint, valid_trip_cnt bigint, total_amount double, avg_amount double, "
    "avg_distance double, avg_duration_sec double, abnormal_trip_cnt bigint"
)
DAILY_OVERVIEW_SCHEMA = DAY_STAT_SCHEMA + ", abnormal_rate double"
ZONE_DAY_STAT_SCHEMA = (
    "biz_date date, pickup_location_id bigint, pickup_borough string, pickup_zone string, "
    "trip_cnt bigint, total_amount double, avg_amount double"
)
ZONE_TOP10_SCHEMA = ZONE_DAY_STAT_SCHEMA + ", rank_no int"
HOUR_STAT_SCHEMA = (
    "biz_date date, pickup_hour int, trip_cnt bigint, valid_trip_cnt bigint, total_amount double, "
    "avg_amount double, avg_distance double, abnormal_trip_cnt bigint"
)
HOUR_TREND_SCHEMA = HOUR_STAT_SCHEMA + ", abnormal_rate double"

VALID_FLAGS = ["is_valid_amount", "is_valid_distance", "is_valid_location"]


def _day_start(date) -> _dt.datetime:
    d = date if isinstance(date, _dt.date) else _dt.date.fromisoformat(str(date))
    return _dt.datetime(d.year, d.month, d.day)


# ---------------------------------------------------------------- expressions

def trip_key(vendor: Column, pickup: Column, dropoff: Column, pu: Column, do: Column, total: Column) -> Column:
    """Lowercase hex MD5 of the non-NULL key parts as text joined by ``|`` (NULL parts skipped).

    Times are written ``yyyy-MM-dd HH:mm:ss``; the amount in shortest decimal
    form with at least one fraction digit.  The key is not unique.
    """
    parts = [vendor.cast("string"), second_text(pickup), second_text(dropoff), pu.cast("string"), do.cast("string"), double_text(total)]
    return F.md5(F.concat_ws("|", *parts))


def all_valid() -> Column:
    """All three validity flags are 1."""
    return (F.col("is_valid_amount") == 1) & (F.col("is_valid_distance") == 1) & (F.col("is_valid_location") == 1)


def any_invalid() -> Column:
    """At least one validity flag is 0."""
    return (F.col("is_valid_amount") == 0) | (F.col("is_valid_distance") == 0) | (F.col("is_valid_location") == 0)


# ---------------------------------------------------------------- raw copy and dimension

def taxi_ingest(raw: DataFrame, biz_date=None) -> DataFrame:
    """Raw trips with a pickup time, all twenty columns, plus ``biz_date`` (the UTC pickup date).

    With ``biz_date`` only that date is kept, filtered as a half-open pickup
    time range so the Parquet scan can skip row groups by their statistics.
    """
    rows = raw.where(F.col("tpep_pickup_datetime").isNotNull())
    if biz_date is not None:
        start = _day_start(biz_date)
        end = start + _dt.timedelta(days=1)
        lo = F.lit(start.isoformat(sep=" ")).cast("timestamp")
        hi = F.lit(end.isoformat(sep=" ")).cast("timestamp")
        rows = rows.where((F.col("tpep_pickup_datetime") >= lo) & (F.col("tpep_pickup_datetime") < hi))
    return rows.select(
        *[F.col(c).cast(RAW_TRIP_TYPES[c]).alias(c) for c in RAW_TRIP_COLUMNS],
        F.to_date("tpep_pickup_datetime").alias("biz_date"),
    )


def zone_ods(raw: DataFrame) -> DataFrame:
    """Zone lookup rows with a location id, unchanged apart from the id typed as bigint."""
    return raw.where(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("bigint").alias("LocationID"), "Borough", "Zone", "service_zone"
    )


def zone_dim(raw: DataFrame) -> DataFrame:
    """Zone dimension with snake-case names; repeated ids are kept, text is not trimmed."""
    return zone_ods(raw).select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


# ---------------------------------------------------------------- detail

def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join the zone dimension twice: pickup and dropoff borough, zone and a match marker.

    Both joins are left joins against a size-checked broadcast of the lookup,
    so the trip side is never shuffled; a repeated zone id gives a copy per row.
    """
    dim = zones.select("location_id", "borough", "zone")
    small = fits_broadcast(dim)
    pu = dim.select(F.col("location_id").alias("_pu_id"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = dim.select(F.col("location_id").alias("_do_id"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    if small:
        pu, do = F.broadcast(pu), F.broadcast(do)
    out = trips.join(pu, trips["PULocationID"] == pu["_pu_id"], "left")
    return out.join(do, out["DOLocationID"] == do["_do_id"], "left")


def taxi_detail(ods: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trip detail: zone names, trip key, pickup hour, duration and three validity flags.

    Rows without a pickup time, dropoff time or business date are dropped;
    invalid trips are flagged and kept.
    """
    kept = ods.where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull() & F.col("biz_date").isNotNull()
    )
    j = with_zones(kept, zones)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return j.select(
        trip_key(F.col("VendorID"), pickup, dropoff, F.col("PULocationID"), F.col("DOLocationID"), F.col("total_amount")).alias("trip_id"),
        F.col("VendorID").alias("vendor_id"),
        pickup.alias("pickup_time"),
        dropoff.alias("dropoff_time"),
        "biz_date",
        F.hour(pickup).alias("pickup_hour"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        "passenger_count", "trip_distance",
        (F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)).alias("trip_duration_sec"),
        "fare_amount", "total_amount", "payment_type",
        F.when((F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0), 1).otherwise(0).alias("is_valid_amount"),
        F.when(F.col("trip_distance") >= 0, 1).otherwise(0).alias("is_valid_distance"),
        F.when(F.col("_pu_id").isNotNull() & F.col("_do_id").isNotNull(), 1).otherwise(0).alias("is_valid_location"),
    )


# ---------------------------------------------------------------- summaries

def _money_parts(with_duration: bool, with_distance: bool = True) -> list[Column]:
    out = [
        F.count(F.lit(1)).alias("trip_cnt"),
        F.count_if(all_valid()).alias("valid_trip_cnt"),
        exact_sum("total_amount").alias("_amount"),
    ]
    if with_distance:
        out.append(exact_sum("trip_distance").alias("_distance"))
    if with_duration:
        out += [F.sum("trip_duration_sec").alias("_duration_sum"), F.count("trip_duration_sec").alias("_duration_n")]
    out.append(F.count_if(any_invalid()).alias("abnormal_trip_cnt"))
    return out


def _money_finish(name: str) -> Column:
    exprs = {
        "total_amount": lambda: rounded_sum("_amount", 2),
        "avg_amount": lambda: rounded_mean("_amount", 2),
        "avg_distance": lambda: rounded_mean("_distance", 2),
        "avg_duration_sec": lambda: rounded_ratio_double(F.col("_duration_sum"), F.col("_duration_n"), 2),
        "abnormal_rate": lambda: rate_or_zero(F.col("abnormal_trip_cnt"), F.col("trip_cnt"), 4),
    }
    return exprs[name]().alias(name) if name in exprs else F.col(name)


ROLLUP_KEYS = ["biz_date", "pickup_hour", "pickup_location_id", "pickup_borough", "pickup_zone"]


def trip_rollup(detail: DataFrame, *more: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Counts and exact sums per business date, pickup hour and pickup zone (and ``keys``), with the aggregates ``more``.

    Every summary is made of these parts, so one scan of the detail serves them all, and
    parts of later trips can be added without it.
    """
    return detail.groupBy(*keys, *ROLLUP_KEYS).agg(*_money_parts(with_duration=True), *more)


def merged_parts(rollup: DataFrame, *keys: str, without: Sequence[str] = ()) -> DataFrame:
    """A ``trip_rollup`` brought together under fewer ``keys``; columns ``without`` are no parts."""
    parts = [f for f in rollup.schema.fields if f.name not in {*keys, *ROLLUP_KEYS, *without}]
    total = lambda f: (merged_sum if f.dataType.typeName() == "struct" else F.sum)(f.name).alias(f.name)
    return rollup.groupBy(*keys).agg(*map(total, parts))


def _finished(parts: DataFrame, schema: str, *more: str) -> DataFrame:
    return parts.select(*more, *[_money_finish(n) for n in schema_names(schema)])


def day_stat(parts: DataFrame, *more: str) -> DataFrame:
    """The day summary from parts brought together by date, with the columns ``more``."""
    return _finished(parts, DAY_STAT_SCHEMA, *more)


def summaries(rollup: DataFrame, without: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The day, zone and hour summaries from a ``trip_rollup``, by table name."""
    zones = merged_parts(rollup.where("pickup_location_id IS NOT NULL"), "biz_date", *ROLLUP_KEYS[2:], without=without)
    hours = merged_parts(rollup.where("pickup_hour IS NOT NULL"), "biz_date", "pickup_hour", without=without)
    return {
        "dws_taxi_day_stat": day_stat(merged_parts(rollup, "biz_date", without=without)),
        "dws_pickup_zone_day_stat": _finished(zones, ZONE_DAY_STAT_SCHEMA),
        "dws_pickup_hour_stat": _finished(hours, HOUR_STAT_SCHEMA),
    }


def taxi_day_stat(detail: DataFrame) -> DataFrame:
    """Per business date: trips, valid and abnormal trips, amount, distance and duration figures."""
    return day_stat(detail.groupBy("biz_date").agg(*_money_parts(with_duration=True)))


def taxi_daily_overview(stat: DataFrame, *more: str) -> DataFrame:
    """The day summary (with its columns ``more``) plus ``abnormal_rate`` (4 places, 0 without trips)."""
    return stat.select(*more, *schema_names(DAY_STAT_SCHEMA), rate_or_zero(F.col("abnormal_trip_cnt"), F.col("trip_cnt")).alias("abnormal_rate"))


def pickup_zone_day_stat(detail: DataFrame) -> DataFrame:
    """Per business date and pickup zone (non-NULL id; unknown ids kept): trips and amounts."""
    rows = detail.where(F.col("pickup_location_id").isNotNull())
    agg = rows.groupBy("biz_date", "pickup_location_id", "pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        exact_sum("total_amount").alias("_amount"),
    )
    return agg.select(*[_money_finish(n) for n in schema_names(ZONE_DAY_STAT_SCHEMA)])


def pickup_zone_top10(stat: DataFrame, n: int = 10) -> DataFrame:
    """Per business date, the ``n`` busiest pickup zones by trips, then stored amount, then id.

    Rows equal on all three (one id under two zone names) are ordered by
    borough and zone so reruns number them the same way.
    """
    ranked = top_n(
        stat,
        ["biz_date"],
        [
            F.desc("trip_cnt"), F.desc("total_amount"), F.asc_nulls_first("pickup_location_id"),
            F.asc_nulls_first("pickup_borough"), F.asc_nulls_first("pickup_zone"),
        ],
        n,
    )
    return ranked.select(*schema_names(ZONE_TOP10_SCHEMA))


def pickup_hour_stat(detail: DataFrame) -> DataFrame:
    """Per business date and non-NULL pickup hour: the day measures without mean duration."""
    rows = detail.where(F.col("pickup_hour").isNotNull())
    agg = rows.groupBy("biz_date", "pickup_hour").agg(*_money_parts(with_duration=False))
    return agg.select(*[_money_finish(n) for n in schema_names(HOUR_STAT_SCHEMA)])


def pickup_hour_trend(hour_stat: DataFrame) -> DataFrame:
    """The hour summary plus ``abnormal_rate``."""
    return hour_stat.select(*schema_names(HOUR_STAT_SCHEMA), rate_or_zero(F.col("abnormal_trip_cnt"), F.col("trip_cnt")).alias("abnormal_rate"))


# ---------------------------------------------------------------- validation

def dropped_rows(raw: DataFrame) -> DataFrame:
    """Raw trips that never reach the detail, by reason (both reasons always present)."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    counts = raw.agg(
        F.count_if(pickup.isNull()).alias("no_pickup_time"),
        F.count_if(pickup.isNotNull() & dropoff.isNull()).alias("no_dropoff_time"),
    )
    reasons = ["no_pickup_time", "no_dropoff_time"]
    out = stack_rows(counts, [], [[F.lit(r), F.col(r)] for r in reasons], ["reason", "row_cnt"])
    return out.select("reason", F.col("row_cnt").cast("long").alias("row_cnt"))


def repeated_trip_keys(ods: DataFrame) -> DataFrame:
    """Trip keys carried by two or more raw trips (with a dropoff), with their date and copy count.

    A grouped count with map-side combining: a key repeated on a third of all
    rows still travels as one partial count per task.
    """
    rows = ods.where(F.col("tpep_dropoff_datetime").isNotNull())
    keyed = rows.select(
        trip_key(F.col("VendorID"), F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), F.col("PULocationID"), F.col("DOLocationID"), F.col("total_amount")).alias("trip_id"),
        "biz_date",
    )
    agg = keyed.groupBy("trip_id").agg(F.min("biz_date").alias("biz_date"), F.count(F.lit(1)).alias("copies"))
    return agg.where(F.col("copies") >= 2).select("trip_id", "biz_date", "copies")


# ---------------------------------------------------------------- payment mix

PAYMENT_MIX_SCHEMA = "biz_date date, payment_type bigint, trip_cnt bigint, total_amount double, avg_amount double, trip_share double"


def payment_mix(detail: DataFrame) -> DataFrame:
    """Per business date and payment type: trips, amount, mean amount and share of the day's trips.

    The per-type aggregate is small (a handful of types per date), so the
    day's total comes from a window over that aggregate, not over the trips.
    """
    agg = detail.groupBy("biz_date", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        exact_sum("total_amount").alias("_amount"),
    )
    day_total = F.sum("trip_cnt").over(Window.partitionBy("biz_date"))
    return agg.select(
        "biz_date", "payment_type", "trip_cnt",
        _money_finish("total_amount"), _money_finish("avg_amount"),
        rate_or_zero(F.col("trip_cnt"), day_total, 4).alias("trip_share"),
    )


# ---------------------------------------------------------------- zones by hour and by destination

ZONE_HOUR_SCHEMA = "pickup_hour int, pickup_location_id bigint, pickup_borough string, pickup_zone string, trip_cnt bigint, biz_date date"


def zone_hour_heat(detail: DataFrame) -> DataFrame:
    """Trips per business date, pickup hour and pickup zone; hours without trips are left out."""
    rows = detail.where(F.col("pickup_location_id").isNotNull() & F.col("pickup_hour").isNotNull())
    return rows.groupBy("biz_date", "pickup_hour", "pickup_location_id", "pickup_borough", "pickup_zone").agg(F.count(F.lit(1)).alias("trip_cnt"))


def zone_flow(ingested: DataFrame) -> DataFrame:
    """Per directed pair of pickup and dropoff zone: trips, share of the pickup zone's trips, and mean figures.

    The pickup zone's total comes from a window over the pairs, not over the trips.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rows = ingested.where(dropoff.isNotNull() & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pairs = rows.groupBy(F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")).agg(
        F.count(F.lit(1)).alias("trip_cnt"),
        exact_sum("trip_distance").alias("_distance"),
        F.sum(F.unix_seconds(dropoff) - F.unix_seconds(pickup)).alias("_seconds"),
        exact_sum("total_amount").alias("_amount"),
    )
    of_pickup = F.sum("trip_cnt").over(Window.partitionBy("pickup_location_id"))
    return pairs.select(
        "pickup_location_id", "dropoff_location_id", "trip_cnt",
        rounded_ratio_double(F.col("trip_cnt"), of_pickup, 4).alias("pickup_share"),
        rounded_mean("_distance", 2).alias("avg_distance"),
        rounded_ratio_double(F.col("_seconds"), F.col("trip_cnt"), 2).alias("avg_duration_sec"),
        rounded_mean("_amount", 2).alias("avg_amount"),
    )
