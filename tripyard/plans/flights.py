"""Flight delay warehouse: raw CSV text to dimensions, cleaned detail, daily statistics and rankings.

Layering: raw text (ODS) -> carrier and airport dimensions (DIM) -> one cleaned
row per flight (DWD) -> daily statistics per carrier, route, origin airport and
scheduled hour (DWS) -> daily top-10 rankings and the hourly trend (ADS).

Delay rates divide the delay count over *all* flights by the number of valid
(neither cancelled nor diverted) flights, so they can exceed 1.  Dimensions are
neither trimmed nor deduplicated: a code listed twice doubles the facts joined
to it (``dimension_key_check`` in ``plans.quality`` reports such keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import schema_names
from ..functions.numeric import lenient_double, lenient_int, rounded_ratio_decimal
from ..operators.relational import bounded_broadcast, require_columns, stack_rows, top_n
from ..operators.sketches import merged_quantiles, quantile_summaries

# The 31 text columns of a raw flight record, in file order.
RAW_FLIGHT_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number", "tail_number",
    "origin_airport", "destination_airport", "scheduled_departure", "departure_time",
    "departure_delay", "taxi_out", "wheels_off", "scheduled_time", "elapsed_time", "air_time",
    "distance", "wheels_on", "taxi_in", "scheduled_arrival", "arrival_time", "arrival_delay",
    "diverted", "cancelled", "cancellation_reason", "air_system_delay", "security_delay",
    "airline_delay", "late_aircraft_delay", "weather_delay",
]
RAW_AIRLINE_COLUMNS = ["iata_code", "airline_name"]
RAW_AIRPORT_COLUMNS = ["iata_code", "airport_name", "city", "state", "country", "latitude", "longitude"]

# Rows missing any of these never reach the detail table.
FLIGHT_KEY_COLUMNS = ["year", "month", "day", "airline", "origin_airport", "destination_airport"]

AIRLINE_DIM_SCHEMA = "airline_code string, airline_name string"
AIRPORT_DIM_SCHEMA = (
    "airport_code string, airport_name string, city string, state string, country string, "
    "latitude double, longitude double"
)
FLIGHT_DETAIL_SCHEMA = (
    "airline_code string, flight_number string, tail_number string, origin_airport string, "
    "destination_airport string, route_code string, day_of_week int, scheduled_departure int, "
    "scheduled_departure_hour int, departure_time int, departure_delay int, taxi_out int, "
    "wheels_off int, scheduled_time int, elapsed_time int, air_time int, distance int, "
    "distance_level string, wheels_on int, taxi_in int, scheduled_arrival int, arrival_time int, "
    "arrival_delay int, is_departure_delayed int, is_arrival_delayed int, is_cancelled int, "
    "is_diverted int, cancellation_reason string, air_system_delay int, security_delay int, "
    "airline_delay int, late_aircraft_delay int, weather_delay int, flight_date string"
)
AIRLINE_DAY_STAT_SCHEMA = (
    "airline_code string, airline_name string, flight_cnt bigint, valid_flight_cnt bigint, "
    "cancelled_cnt bigint, diverted_cnt bigint, departure_delay_cnt bigint, arrival_delay_cnt bigint, "
    "avg_departure_delay_min decimal(16,2), avg_arrival_delay_min decimal(16,2), "
    "departure_delay_rate decimal(16,4), arrival_delay_rate decimal(16,4), cancel_rate decimal(16,4), "
    "flight_date string"
)
ROUTE_DAY_STAT_SCHEMA = (
    "route_code string, origin_airport string, destination_airport string, flight_cnt bigint, "
    "valid_flight_cnt bigint, arrival_delay_cnt bigint, avg_arrival_delay_min decimal(16,2), "
    "arrival_delay_rate decimal(16,4), avg_distance decimal(16,2), flight_date string"
)
AIRPORT_DAY_STAT_SCHEMA = (
    "airport_code string, airport_name string, city string, state string, flight_cnt bigint, "
    "valid_flight_cnt bigint, departure_delay_cnt bigint, avg_departure_delay_min decimal(16,2), "
    "departure_delay_rate decimal(16,4), flight_date string"
)
HOUR_DAY_STAT_SCHEMA = (
    "scheduled_departure_hour int, flight_cnt bigint, valid_flight_cnt bigint, "
    "departure_delay_cnt bigint, arrival_delay_cnt bigint, avg_departure_delay_min decimal(16,2), "
    "avg_arrival_delay_min decimal(16,2), departure_delay_rate decimal(16,4), "
    "arrival_delay_rate decimal(16,4), flight_date string"
)
AIRLINE_DELAY_RANK_SCHEMA = (
    "airline_code string, airline_name string, flight_cnt bigint, valid_flight_cnt bigint, "
    "arrival_delay_cnt bigint, avg_arrival_delay_min decimal(16,2), arrival_delay_rate decimal(16,4), "
    "rank_no int, flight_date string"
)
ROUTE_DELAY_TOPN_SCHEMA = (
    "route_code string, origin_airport string, destination_airport string, flight_cnt bigint, "
    "valid_flight_cnt bigint, arrival_delay_cnt bigint, avg_arrival_delay_min decimal(16,2), "
    "arrival_delay_rate decimal(16,4), rank_no int, flight_date string"
)
AIRPORT_DELAY_TOPN_SCHEMA = (
    "airport_code string, airport_name string, city string, state string, flight_cnt bigint, "
    "valid_flight_cnt bigint, departure_delay_cnt bigint, avg_departure_delay_min decimal(16,2), "
    "departure_delay_rate decimal(16,4), rank_no int, flight_date string"
)

# Raw columns typed as int in the detail under their own names.
_PLAIN_INT_COLUMNS = [
    "day_of_week", "scheduled_departure", "departure_time", "departure_delay", "taxi_out",
    "wheels_off", "scheduled_time", "elapsed_time", "air_time", "distance", "wheels_on", "taxi_in",
    "scheduled_arrival", "arrival_time", "arrival_delay", "air_system_delay", "security_delay",
    "airline_delay", "late_aircraft_delay", "weather_delay",
]


# ---------------------------------------------------------------- expressions

def route_code(origin: Column, dest: Column) -> Column:
    """Directed route label ``ORIGIN-DEST``."""
    return F.concat_ws("-", origin, dest)


def clock_hour(hhmm: Column) -> Column:
    """Hour of an HHMM clock text: left-pad to four digits, take the first two, 24 becomes 0."""
    h = lenient_int(F.substring(F.lpad(hhmm, 4, "0"), 1, 2))
    return F.when(h == 24, F.lit(0)).otherwise(h)


def distance_level(miles: Column) -> Column:
    """Distance band: short below 500 miles, medium below 1500, long from 1500, unknown when NULL."""
    return (
        F.when(miles.isNull(), "unknown")
        .when(miles < 500, "short")
        .when(miles < 1500, "medium")
        .otherwise("long")
    )


def delay_flag(minutes: Column) -> Column:
    """1 when a delay is above zero minutes, otherwise 0 (NULL included)."""
    return F.when(minutes > 0, F.lit(1)).otherwise(F.lit(0))


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """Year, month and day texts as ``yyyy-MM-dd`` text; NULL when no such calendar date."""
    two = lambda part: F.when(F.length(part) < 2, F.lpad(part, 2, "0")).otherwise(part)
    text = F.concat_ws("-", y, two(m), two(d))
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.date_format(parsed, "yyyy-MM-dd")


# ---------------------------------------------------------------- dimensions

def airline_dim(raw: DataFrame) -> DataFrame:
    """Carrier rows with a non-empty code, renamed; no trimming, no deduplication."""
    code = F.col("iata_code")
    return raw.where(code.isNotNull() & (code != "")).select(
        code.alias("airline_code"), F.col("airline_name").cast("string").alias("airline_name")
    )


def airport_dim(raw: DataFrame) -> DataFrame:
    """Airport rows with a non-empty code; coordinates read as numbers."""
    code = F.col("iata_code")
    return raw.where(code.isNotNull() & (code != "")).select(
        code.alias("airport_code"),
        "airport_name", "city", "state", "country",
        lenient_double(F.col("latitude")).alias("latitude"),
        lenient_double(F.col("longitude")).alias("longitude"),
    )


# ---------------------------------------------------------------- detail

def flight_detail(raw: DataFrame) -> DataFrame:
    """One typed row per raw flight with all six key fields present (empty text passes).

    A scan, a filter and two projections: no shuffle.  Each text field is
    parsed once in the first projection; flags, bands and the hour are derived
    from the typed values in the second.  Impossible dates keep the row with a
    NULL ``flight_date``.
    """
    kept = require_columns(raw, FLIGHT_KEY_COLUMNS)
    typed = kept.select(
        F.col("airline").alias("airline_code"),
        "flight_number", "tail_number", "origin_airport", "destination_airport", "cancellation_reason",
        *[lenient_int(F.col(c)).alias(c) for c in _PLAIN_INT_COLUMNS],
        lenient_int(F.col("cancelled")).alias("is_cancelled"),
        lenient_int(F.col("diverted")).alias("is_diverted"),
        clock_hour(F.col("scheduled_departure")).alias("scheduled_departure_hour"),
        date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("flight_date"),
    )
    derived = {
        "route_code": route_code(F.col("origin_airport"), F.col("destination_airport")),
        "distance_level": distance_level(F.col("distance")),
        "is_departure_delayed": delay_flag(F.col("departure_delay")),
        "is_arrival_delayed": delay_flag(F.col("arrival_delay")),
    }
    return typed.select(*[derived[n].alias(n) if n in derived else F.col(n) for n in schema_names(FLIGHT_DETAIL_SCHEMA)])


# ---------------------------------------------------------------- joins

def with_airline(detail: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name``; every dimension row with the code gives a copy, unknown codes keep one."""
    dim = bounded_broadcast(airlines.select("airline_code", "airline_name"))
    return detail.join(dim, "airline_code", "left")


def with_origin_airport(detail: DataFrame, airports: DataFrame) -> DataFrame:
    """Add name, city and state of the origin airport (copies per matching row, one NULL copy if none)."""
    dim = bounded_broadcast(
        airports.select(
            F.col("airport_code").alias("_dim_code"),
            F.col("airport_name"), F.col("city"), F.col("state"),
        )
    )
    return detail.join(dim, detail["origin_airport"] == dim["_dim_code"], "left").drop("_dim_code")


# ---------------------------------------------------------------- measures

def _valid() -> Column:
    return (F.col("is_cancelled") == 0) & (F.col("is_diverted") == 0)


def _flight_measures(dep: bool, arr: bool, extra: bool = False, distance: bool = False) -> list[Column]:
    """Partial measures; ``_finish`` turns sums and counts into rounded averages and rates."""
    out = [
        F.count(F.lit(1)).alias("flight_cnt"),
        F.count_if(_valid()).alias("valid_flight_cnt"),
    ]
    if extra:
        out += [
            F.sum("is_cancelled").cast("long").alias("cancelled_cnt"),
            F.sum("is_diverted").cast("long").alias("diverted_cnt"),
        ]
    if dep:
        out += [
            F.sum("is_departure_delayed").cast("long").alias("departure_delay_cnt"),
            F.sum("departure_delay").cast("long").alias("_dep_sum"),
            F.count("departure_delay").alias("_dep_n"),
        ]
    if arr:
        out += [
            F.sum("is_arrival_delayed").cast("long").alias("arrival_delay_cnt"),
            F.sum("arrival_delay").cast("long").alias("_arr_sum"),
            F.count("arrival_delay").alias("_arr_n"),
        ]
    if distance:
        out += [F.sum("distance").cast("long").alias("_dist_sum"), F.count("distance").alias("_dist_n")]
    return out


def _finished(name: str) -> Column:
    """Final expression of a measure from the partial columns."""
    def avg(total: str, n: str) -> Column:
        return rounded_ratio_decimal(F.col(total), F.col(n), 2)

    def rate(count: str, base: str) -> Column:
        return rounded_ratio_decimal(F.col(count), F.col(base), 4)

    exprs = {
        "avg_departure_delay_min": lambda: avg("_dep_sum", "_dep_n"),
        "avg_arrival_delay_min": lambda: avg("_arr_sum", "_arr_n"),
        "avg_distance": lambda: avg("_dist_sum", "_dist_n"),
        "departure_delay_rate": lambda: rate("departure_delay_cnt", "valid_flight_cnt"),
        "arrival_delay_rate": lambda: rate("arrival_delay_cnt", "valid_flight_cnt"),
        "cancel_rate": lambda: rate("cancelled_cnt", "flight_cnt"),
    }
    return exprs[name]().alias(name) if name in exprs else F.col(name)


def _finish(df: DataFrame, schema: str) -> DataFrame:
    return df.select(*[_finished(n) for n in schema_names(schema)])


# ---------------------------------------------------------------- daily statistics

def airline_day_stat(detail: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per carrier, carrier name and date: counts, cancellations, diversions, delay averages and rates."""
    joined = with_airline(detail, airlines)
    agg = joined.groupBy("airline_code", "airline_name", "flight_date").agg(*_flight_measures(True, True, extra=True))
    return _finish(agg, AIRLINE_DAY_STAT_SCHEMA)


def route_day_stat(detail: DataFrame) -> DataFrame:
    """Per directed route and date: arrival delay figures and mean distance."""
    agg = detail.groupBy("route_code", "origin_airport", "destination_airport", "flight_date").agg(
        *_flight_measures(False, True, distance=True)
    )
    return _finish(agg, ROUTE_DAY_STAT_SCHEMA)


def airport_day_stat(detail: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin airport (with name, city, state) and date: departure delay figures."""
    joined = with_origin_airport(detail, airports).withColumnRenamed("origin_airport", "airport_code")
    agg = joined.groupBy("airport_code", "airport_name", "city", "state", "flight_date").agg(
        *_flight_measures(True, False)
    )
    return _finish(agg, AIRPORT_DAY_STAT_SCHEMA)


def hour_day_stat(detail: DataFrame) -> DataFrame:
    """Per scheduled departure hour and date (NULL hour its own group): delay figures."""
    agg = detail.groupBy("scheduled_departure_hour", "flight_date").agg(*_flight_measures(True, True))
    return _finish(agg, HOUR_DAY_STAT_SCHEMA)


def hour_delay_trend(hour_stat: DataFrame) -> DataFrame:
    """The hourly delay trend published for dashboards: the hour statistic unchanged."""
    return hour_stat.select(*schema_names(HOUR_DAY_STAT_SCHEMA))


# ---------------------------------------------------------------- rankings

def airline_delay_rank(stat: DataFrame, n: int = 10) -> DataFrame:
    """Per date, the ``n`` carriers with the worst stored arrival delay rate.

    Rows equal on every ranking measure and code (one code listed under two
    names) are ordered by name, so reruns number them the same way.
    """
    ranked = top_n(
        stat.where(F.col("valid_flight_cnt") > 0),
        ["flight_date"],
        [
            F.desc("arrival_delay_rate"), F.desc("arrival_delay_cnt"), F.desc("flight_cnt"),
            F.asc_nulls_first("airline_code"), F.asc_nulls_first("airline_name"),
        ],
        n,
    )
    return ranked.select(*schema_names(AIRLINE_DELAY_RANK_SCHEMA))


def route_delay_topn(stat: DataFrame, n: int = 10, min_valid: int = 5) -> DataFrame:
    """Per date, the ``n`` routes with the worst arrival delay rate among those with enough valid flights."""
    ranked = top_n(
        stat.where(F.col("valid_flight_cnt") >= min_valid),
        ["flight_date"],
        [
            F.desc("arrival_delay_rate"), F.desc("arrival_delay_cnt"), F.desc("flight_cnt"),
            F.asc_nulls_first("route_code"), F.asc_nulls_first("origin_airport"), F.asc_nulls_first("destination_airport"),
        ],
        n,
    )
    return ranked.select(*schema_names(ROUTE_DELAY_TOPN_SCHEMA))


def airport_delay_topn(stat: DataFrame, n: int = 10, min_valid: int = 5) -> DataFrame:
    """Per date, the ``n`` origin airports with the worst departure delay rate among busy enough ones."""
    ranked = top_n(
        stat.where(F.col("valid_flight_cnt") >= min_valid),
        ["flight_date"],
        [
            F.desc("departure_delay_rate"), F.desc("departure_delay_cnt"), F.desc("flight_cnt"),
            F.asc_nulls_first("airport_code"), F.asc_nulls_first("airport_name"),
            F.asc_nulls_first("city"), F.asc_nulls_first("state"),
        ],
        n,
    )
    return ranked.select(*schema_names(AIRPORT_DELAY_TOPN_SCHEMA))


# ---------------------------------------------------------------- validation

def flight_reject_report(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw flight rows dropped or damaged on the way to the detail, counted by reason, in one pass.

    ``missing_key`` rows are dropped.  Among kept rows, ``bad_date`` has no
    calendar date, ``unknown_airline`` and ``unknown_origin`` match no non-empty
    lookup code exactly; a row may count under several of these.
    """
    def codes(raw: DataFrame, flag: str) -> DataFrame:
        c = F.col("iata_code")
        return bounded_broadcast(raw.where(c.isNotNull() & (c != "")).select(c.alias(f"{flag}_code")).distinct().withColumn(flag, F.lit(1)))

    missing = None
    for c in FLIGHT_KEY_COLUMNS:
        term = F.col(c).isNull()
        missing = term if missing is None else missing | term
    base = flights.select(
        *FLIGHT_KEY_COLUMNS,
        missing.alias("_missing"),
        date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("_date"),
    )
    al = codes(airlines, "_airline_ok")
    ap = codes(airports, "_origin_ok")
    joined = base.join(al, base["airline"] == al["_airline_ok_code"], "left").join(
        ap, base["origin_airport"] == ap["_origin_ok_code"], "left"
    )
    kept = ~F.col("_missing")
    counts = joined.agg(
        F.count_if(F.col("_missing")).alias("missing_key"),
        F.count_if(kept & F.col("_date").isNull()).alias("bad_date"),
        F.count_if(kept & F.col("_airline_ok").isNull()).alias("unknown_airline"),
        F.count_if(kept & F.col("_origin_ok").isNull()).alias("unknown_origin"),
    )
    reasons = ["missing_key", "bad_date", "unknown_airline", "unknown_origin"]
    out = stack_rows(counts, [], [[F.lit(r), F.col(r)] for r in reasons], ["reason", "row_cnt"])
    return out.select("reason", F.col("row_cnt").cast("long").alias("row_cnt"))


# ---------------------------------------------------------------- cancellations

# Cancellation reason codes and the column each is counted in.
CANCELLATION_REASONS = [("A", "carrier_cnt"), ("B", "weather_cnt"), ("C", "national_air_system_cnt"), ("D", "security_cnt")]
CANCELLATION_SCHEMA = (
    "airline_code string, flight_cnt bigint, cancelled_cnt bigint, carrier_cnt bigint, weather_cnt bigint, "
    "national_air_system_cnt bigint, security_cnt bigint, other_reason_cnt bigint, cancel_rate decimal(16,4), "
    "flight_date string"
)


def cancellation_reasons(detail: DataFrame) -> DataFrame:
    """Per carrier and date: cancelled flights by cause (carrier, weather, air system, security).

    One grouped aggregate with a conditional count per cause; a cancelled
    flight without a known cause code is counted in ``other_reason_cnt``.
    """
    cancelled = F.col("is_cancelled") == 1
    reason = F.col("cancellation_reason")
    known = [code for code, _ in CANCELLATION_REASONS]
    agg = detail.groupBy("airline_code", "flight_date").agg(
        F.count(F.lit(1)).alias("flight_cnt"),
        F.count_if(cancelled).alias("cancelled_cnt"),
        *[F.count_if(cancelled & (reason == code)).alias(name) for code, name in CANCELLATION_REASONS],
        F.count_if(cancelled & (reason.isNull() | ~reason.isin(*known))).alias("other_reason_cnt"),
    )
    return agg.select(
        *[F.col(n) for n in schema_names(CANCELLATION_SCHEMA) if n != "cancel_rate" and n != "flight_date"],
        rounded_ratio_decimal(F.col("cancelled_cnt"), F.col("flight_cnt"), 4).alias("cancel_rate"),
        "flight_date",
    )


# ---------------------------------------------------------------- where delays come from

DELAY_CAUSES = ["air_system_delay", "security_delay", "airline_delay", "late_aircraft_delay", "weather_delay"]


def delay_causes(detail: DataFrame) -> DataFrame:
    """Per carrier, date and cause: flights concerned, delay minutes and share of that day's delay minutes."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in DELAY_CAUSES]
    agg = detail.groupBy("flight_date", "airline_code").agg(*sums, *[F.count_if(F.col(c) > 0).alias(f"{c}_cnt") for c in DELAY_CAUSES])
    total = sum((F.col(c) for c in DELAY_CAUSES[1:]), F.col(DELAY_CAUSES[0]))
    rows = [[F.lit(c), F.col(f"{c}_cnt"), F.col(c), rounded_ratio_decimal(F.col(c), total, 4)] for c in DELAY_CAUSES]
    return stack_rows(agg, ["flight_date", "airline_code"], rows, ["cause", "flight_cnt", "delay_min", "delay_share"])


def rotation_delay(detail: DataFrame) -> DataFrame:
    """Per carrier and date: legs, and how many follow an inbound leg, link to it, find it late and leave late.

    Legs of one aircraft are first counted by what matters, so repeated rows
    add nothing to what is gathered for each departure time.
    """
    legs = detail.where("is_cancelled = 0 AND is_diverted = 0 AND flight_date IS NOT NULL AND scheduled_departure IS NOT NULL AND tail_number <> ''")
    aircraft_day = ["tail_number", "flight_date"]
    kinds = ["airline_code", "origin_airport", "destination_airport", "is_arrival_delayed", "is_departure_delayed"]
    counted = legs.groupBy(*aircraft_day, "scheduled_departure", *kinds).agg(F.count(F.lit(1)).alias("n"))
    slots = counted.groupBy(*aircraft_day, "scheduled_departure").agg(F.collect_list(F.struct(*kinds, "n")).alias("legs"))
    before = F.lag("legs").over(Window.partitionBy(*aircraft_day).orderBy("scheduled_departure"))
    followed = slots.withColumn("inbound", before).select("flight_date", F.explode("legs").alias("leg"), "inbound")
    links = lambda x: x["destination_airport"] == F.col("leg.origin_airport")
    linked = F.coalesce(F.exists("inbound", links), F.lit(False))
    late = F.coalesce(F.exists("inbound", lambda x: links(x) & (x["is_arrival_delayed"] == 1)), F.lit(False))
    count = lambda condition, name: F.sum(F.when(condition, F.col("leg.n")).otherwise(0)).alias(name)
    return followed.groupBy("flight_date", F.col("leg.airline_code").alias("airline_code")).agg(
        F.sum("leg.n").alias("leg_cnt"), count(F.col("inbound").isNotNull(), "inbound_cnt"), count(linked, "linked_cnt"),
        count(late, "late_inbound_cnt"), count(late & (F.col("leg.is_departure_delayed") == 1), "carried_cnt"),
    )


# ---------------------------------------------------------------- delay quantiles

def delay_spread(detail: DataFrame) -> DataFrame:
    """Per carrier and date: flights with an arrival delay and a sketch of the delays, to be stored."""
    return quantile_summaries(detail.where("flight_date IS NOT NULL"), ["airline_code", "flight_date"], "arrival_delay")


def delay_quantiles(spread: DataFrame) -> DataFrame:
    """Median and 90th-percentile arrival delay per carrier, for every date and month, from the stored ``delay_spread``."""
    periods = spread.withColumn("period", F.explode(F.array("flight_date", F.substring("flight_date", 1, 7))))
    found = merged_quantiles(periods, ["airline_code", "period"], {"delay_p50": 0.5, "delay_p90": 0.9})
    return found.select("airline_code", "period", F.col("n").alias("flight_cnt"), F.col("delay_p50").cast("int"), F.col("delay_p90").cast("int"))


# ---------------------------------------------------------------- connections

LEAST_CHANGE, MOST_CHANGE = 30, 120  # minutes between an arrival and a connecting departure


def _minute_of_day(clock: str) -> Column:
    """Minutes since midnight of an HHMM number from 0 to 2400; NULL for anything else."""
    c = F.col(clock)
    return F.when(c.between(0, 2400) & (c % 100 < 60), F.floor(c / 100) * 60 + c % 100)


def missed_connections(detail: DataFrame) -> DataFrame:
    """Per departure date, carrier and airport: connections, and how many broke by a cancellation or were missed.

    A connection is an arriving and a departing leg of one carrier at one airport, 30 to 120
    minutes apart by schedule, that does not lead back.  Arrivals alike in all that matters are
    counted first, so that repeated rows on both sides do not multiply.  They are then looked up
    by stretches of time as long as the widest gap, so that each departure meets those of the
    one or two stretches in its reach instead of all.
    """
    legs = detail.where("flight_date IS NOT NULL").select(
        "airline_code", "origin_airport", "destination_airport", "flight_date",
        (F.unix_date(F.to_date("flight_date")) * 1440).cast("long").alias("midnight"),
        _minute_of_day("scheduled_departure").alias("out"), _minute_of_day("scheduled_arrival").alias("back"),
        "departure_delay", "arrival_delay",
        F.coalesce(F.col("is_cancelled") == 1, F.lit(False)).alias("cancelled"), F.coalesce(F.col("is_diverted") == 1, F.lit(False)).alias("diverted"),
    ).where("out IS NOT NULL")
    landing = F.col("midnight") + F.col("back") + F.when(F.col("out") - F.col("back") > 180, 1440).otherwise(0)
    arrivals = legs.where("back IS NOT NULL").groupBy(
        F.col("airline_code").alias("carrier"), F.col("destination_airport").alias("airport"), F.col("origin_airport").alias("come_from"), landing.alias("landing"),
        F.col("arrival_delay").alias("late_in"), (F.col("cancelled") | F.col("diverted")).alias("lost_in"),
    ).agg(F.count(F.lit(1)).alias("n_in")).withColumn("stretch", F.floor(F.col("landing") / MOST_CHANGE))
    departures = legs.select(
        "airline_code", "origin_airport", "destination_airport", "flight_date", (F.col("midnight") + F.col("out")).alias("leaving"), "departure_delay", "cancelled",
    )
    stretch = lambda gap: F.floor((F.col("leaving") - gap) / MOST_CHANGE)
    met = departures.withColumn("near", F.explode(F.sequence(stretch(MOST_CHANGE), stretch(LEAST_CHANGE)))).join(
        arrivals, (F.col("airline_code") == F.col("carrier")) & (F.col("origin_airport") == F.col("airport")) & (F.col("near") == F.col("stretch"))
        & (F.col("leaving") - F.col("landing")).between(LEAST_CHANGE, MOST_CHANGE) & (F.col("destination_airport") != F.col("come_from")),
    )
    lost = F.col("lost_in") | F.col("cancelled")
    late = F.col("leaving") + F.col("departure_delay") - F.col("landing") - F.col("late_in") < LEAST_CHANGE
    return met.groupBy("flight_date", "airline_code", F.col("airport").alias("airport_code")).agg(
        F.sum("n_in").alias("connection_cnt"), F.sum(F.when(lost, F.col("n_in")).otherwise(0)).alias("cancelled_cnt"), F.sum(F.when(~lost & late, F.col("n_in")).otherwise(0)).alias("missed_cnt"),
    )


def of_date(raw: DataFrame, date: str) -> DataFrame:
    """Raw flights of one ``yyyy-MM-dd`` date, by plain comparisons that reach the file scan."""
    year, month, day = date.split("-")
    either = lambda part: [part, part[1:]] if part.startswith("0") else [part]
    return raw.where((F.col("year") == year) & F.col("month").isin(either(month)) & F.col("day").isin(either(day)))
