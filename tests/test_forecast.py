"""Arrival forecasts: the line they learn, their quality on later dates, and rows with missing values."""

from statistics import median

import pytest

from tripyard.jobs.flights import flight_arrival_forecast, flight_detail
from tripyard.plans import forecast

COLUMNS = "flight_date string, airline_code string, flight_number string, origin_airport string, destination_airport string, scheduled_departure int, departure_delay int, arrival_delay int, taxi_out int, distance int, scheduled_time int"


def flights(spark, rows):
    return spark.createDataFrame([("2015-01-01", "A", "1", "X", "Y", 900, *r) for r in rows], COLUMNS)


def test_a_known_line_is_learned(spark):
    rows = [(d, d + t + 3 + 2 * x - y, t, x, y) for d, t, x, y in [(i % 7, i % 5, i % 11, i % 13) for i in range(300)]]
    model = forecast.fit_arrival(flights(spark, rows))
    # The outermost flights are drawn in to the rest, which turns the line a little.
    assert (model.start, *model.slopes) == pytest.approx((3, 2, -1), abs=0.01)
    got = forecast.forecast_arrival(flights(spark, [(4, None, 6, 10, 5), (4, 99, 6, 10, 5), (4, 0, 6, None, None), (None, 1, 1, 1, 1)]), model).collect()
    assert [r.expected_delay for r in got] == pytest.approx([28, 28, 4 + 6 + 3 + 2 * model.means[0] - model.means[1]], abs=0.1)
    nothing = forecast.fit_arrival(flights(spark, [(None, 1, 1, 1, 1)]))
    assert forecast.forecast_arrival(flights(spark, [(4, None, 6, None, 5)]), nothing).first().expected_delay == 10


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecasts_halve_the_error_of_the_departure_delay(spark, data_root, folder):
    rows = flight_arrival_forecast(spark, f"{data_root}/{folder}").collect()
    due = "flight_date >= '2015-01-25' AND departure_delay IS NOT NULL AND taxi_out IS NOT NULL"
    assert len(rows) == flight_detail(spark, f"{data_root}/{folder}").where(due).count() and all(r.expected_delay is not None for r in rows)
    landed = [r for r in rows if r.arrival_delay is not None]
    assert median(abs(r.expected_delay - r.arrival_delay) for r in landed) <= median(abs(r.departure_delay - r.arrival_delay) for r in landed) / 2
