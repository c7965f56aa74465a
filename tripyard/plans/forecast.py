"""Arrival delay of a flight as forecast at take-off."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("distance", "scheduled_time")
OUTER = 0.01  # share of flights at either end whose values are drawn in to the rest, so that wrong entries do not bend the line
FORECAST_COLUMNS = (
    "flight_date", "airline_code", "flight_number", "origin_airport", "destination_airport", "scheduled_departure", "departure_delay", "arrival_delay",
)


class ArrivalModel(NamedTuple):
    """What a flight makes up or loses after take-off: a line over ``MEASURES``, whose means stand in for missing ones."""

    start: float
    slopes: tuple[float, ...]
    means: tuple[float, ...]


def _after_take_off():
    return F.col("arrival_delay").cast("double") - F.col("departure_delay") - F.col("taxi_out")


def fit_arrival(detail: DataFrame) -> ArrivalModel:
    """Learn from all flights of ``detail`` with their delays and taxi time; without any, nothing is made up or lost."""
    rows = detail.select(_after_take_off().alias("gain"), *[F.col(m).cast("double").alias(m) for m in MEASURES]).where(F.col("gain").isNotNull())
    # Whole minutes have few different values, so exact percentiles are counts of these.
    ends = lambda name: F.percentile(name, F.array(F.lit(OUTER), F.lit(1 - OUTER))).alias(name)
    bounds = rows.agg(*map(ends, rows.columns)).first()
    if bounds["gain"] is None:
        return ArrivalModel(0.0, (0.0,) * len(MEASURES), (0.0,) * len(MEASURES))
    for name in rows.columns:
        if bounds[name] is not None:
            low, high = map(F.lit, bounds[name])
            rows = rows.withColumn(name, F.when(F.col(name) < low, low).when(F.col(name) > high, high).otherwise(F.col(name)))
    means = tuple(x or 0.0 for x in rows.agg(*map(F.avg, MEASURES)).first())
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(rows.fillna(dict(zip(MEASURES, means))))
    line = LinearRegression(labelCol="gain").fit(vectors)
    return ArrivalModel(float(line.intercept), tuple(map(float, line.coefficients)), means)


def forecast_arrival(detail: DataFrame, model: ArrivalModel) -> DataFrame:
    """Forecast of every flight that has taken off, that is, with a departure delay and a taxi time.

    Only the schedule, the departure and the taxi time are used, so equal flights
    get equal forecasts, whatever happened later.
    """
    expected = F.col("departure_delay").cast("double") + F.col("taxi_out") + F.lit(model.start)
    for name, slope, mean in zip(MEASURES, model.slopes, model.means):
        expected = expected + F.lit(slope) * F.coalesce(F.col(name).cast("double"), F.lit(mean))
    flown = detail.where(F.col("departure_delay").isNotNull() & F.col("taxi_out").isNotNull())
    return flown.select(*FORECAST_COLUMNS, expected.alias("expected_delay"))
