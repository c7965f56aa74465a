-- airline_day_stat: DuckDB statement over the raw tables, stating what the Spark job returns.
WITH d AS (
SELECT
  airline AS airline_code,
  flight_number AS flight_number,
  tail_number AS tail_number,
  origin_airport AS origin_airport,
  destination_airport AS destination_airport,
  concat_ws('-', origin_airport, destination_airport) AS route_code,
  TRY_CAST(trunc(TRY_CAST(trim(day_of_week) AS DOUBLE)) AS INTEGER) AS day_of_week,
  TRY_CAST(trunc(TRY_CAST(trim(scheduled_departure) AS DOUBLE)) AS INTEGER) AS scheduled_departure,
  CASE WHEN TRY_CAST(trunc(TRY_CAST(trim(substr(lpad(scheduled_departure, 4, '0'), 1, 2)) AS DOUBLE)) AS INTEGER) = 24 THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(trim(substr(lpad(scheduled_departure, 4, '0'), 1, 2)) AS DOUBLE)) AS INTEGER) END AS scheduled_departure_hour,
  TRY_CAST(trunc(TRY_CAST(trim(departure_time) AS DOUBLE)) AS INTEGER) AS departure_time,
  TRY_CAST(trunc(TRY_CAST(trim(departure_delay) AS DOUBLE)) AS INTEGER) AS departure_delay,
  TRY_CAST(trunc(TRY_CAST(trim(taxi_out) AS DOUBLE)) AS INTEGER) AS taxi_out,
  TRY_CAST(trunc(TRY_CAST(trim(wheels_off) AS DOUBLE)) AS INTEGER) AS wheels_off,
  TRY_CAST(trunc(TRY_CAST(trim(scheduled_time) AS DOUBLE)) AS INTEGER) AS scheduled_time,
  TRY_CAST(trunc(TRY_CAST(trim(elapsed_time) AS DOUBLE)) AS INTEGER) AS elapsed_time,
  TRY_CAST(trunc(TRY_CAST(trim(air_time) AS DOUBLE)) AS INTEGER) AS air_time,
  TRY_CAST(trunc(TRY_CAST(trim(distance) AS DOUBLE)) AS INTEGER) AS distance,
  CASE WHEN TRY_CAST(trunc(TRY_CAST(trim(distance) AS DOUBLE)) AS INTEGER) IS NULL THEN 'unknown' WHEN TRY_CAST(trunc(TRY_CAST(trim(distance) AS DOUBLE)) AS INTEGER) < 500 THEN 'short' WHEN TRY_CAST(trunc(TRY_CAST(trim(distance) AS DOUBLE)) AS INTEGER) < 1500 THEN 'medium' ELSE 'long' END AS distance_level,
  TRY_CAST(trunc(TRY_CAST(trim(wheels_on) AS DOUBLE)) AS INTEGER) AS wheels_on,
  TRY_CAST(trunc(TRY_CAST(trim(taxi_in) AS DOUBLE)) AS INTEGER) AS taxi_in,
  TRY_CAST(trunc(TRY_CAST(trim(scheduled_arrival) AS DOUBLE)) AS INTEGER) AS scheduled_arrival,
  TRY_CAST(trunc(TRY_CAST(trim(arrival_time) AS DOUBLE)) AS INTEGER) AS arrival_time,
  TRY_CAST(trunc(TRY_CAST(trim(arrival_delay) AS DOUBLE)) AS INTEGER) AS arrival_delay,
  CASE WHEN TRY_CAST(trunc(TRY_CAST(trim(departure_delay) AS DOUBLE)) AS INTEGER) > 0 THEN 1 ELSE 0 END AS is_departure_delayed,
  CASE WHEN TRY_CAST(trunc(TRY_CAST(trim(arrival_delay) AS DOUBLE)) AS INTEGER) > 0 THEN 1 ELSE 0 END AS is_arrival_delayed,
  TRY_CAST(trunc(TRY_CAST(trim(cancelled) AS DOUBLE)) AS INTEGER) AS is_cancelled,
  TRY_CAST(trunc(TRY_CAST(trim(diverted) AS DOUBLE)) AS INTEGER) AS is_diverted,
  cancellation_reason AS cancellation_reason,
  TRY_CAST(trunc(TRY_CAST(trim(air_system_delay) AS DOUBLE)) AS INTEGER) AS air_system_delay,
  TRY_CAST(trunc(TRY_CAST(trim(security_delay) AS DOUBLE)) AS INTEGER) AS security_delay,
  TRY_CAST(trunc(TRY_CAST(trim(airline_delay) AS DOUBLE)) AS INTEGER) AS airline_delay,
  TRY_CAST(trunc(TRY_CAST(trim(late_aircraft_delay) AS DOUBLE)) AS INTEGER) AS late_aircraft_delay,
  TRY_CAST(trunc(TRY_CAST(trim(weather_delay) AS DOUBLE)) AS INTEGER) AS weather_delay,
  strftime(CASE WHEN regexp_full_match(concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0')), '\d{4}-\d{2}-\d{2}') THEN try_strptime(concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0')), '%Y-%m-%d') END, '%Y-%m-%d') AS flight_date
FROM flights
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND airline IS NOT NULL
  AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
), a AS (
SELECT iata_code AS airline_code, airline_name FROM airlines WHERE iata_code IS NOT NULL AND iata_code <> ''
)
SELECT d.airline_code, a.airline_name,
  count(*) AS flight_cnt,
  count(*) FILTER (WHERE is_cancelled = 0 AND is_diverted = 0) AS valid_flight_cnt,
  CAST(sum(is_cancelled) AS BIGINT) AS cancelled_cnt,
  CAST(sum(is_diverted) AS BIGINT) AS diverted_cnt,
  CAST(sum(is_departure_delayed) AS BIGINT) AS departure_delay_cnt,
  CAST(sum(is_arrival_delayed) AS BIGINT) AS arrival_delay_cnt,
  CASE WHEN count(departure_delay) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(sum(departure_delay) AS HUGEINT)) * ((abs(CAST(sum(departure_delay) AS HUGEINT)) * 200 + CAST(count(departure_delay) AS HUGEINT)) // (2 * CAST(count(departure_delay) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(16,2)) END AS avg_departure_delay_min,
  CASE WHEN count(arrival_delay) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(sum(arrival_delay) AS HUGEINT)) * ((abs(CAST(sum(arrival_delay) AS HUGEINT)) * 200 + CAST(count(arrival_delay) AS HUGEINT)) // (2 * CAST(count(arrival_delay) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(16,2)) END AS avg_arrival_delay_min,
  CASE WHEN count(*) FILTER (WHERE is_cancelled = 0 AND is_diverted = 0) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(sum(is_departure_delayed) AS HUGEINT)) * ((abs(CAST(sum(is_departure_delayed) AS HUGEINT)) * 20000 + CAST(count(*) FILTER (WHERE is_cancelled = 0 AND is_diverted = 0) AS HUGEINT)) // (2 * CAST(count(*) FILTER (WHERE is_cancelled = 0 AND is_diverted = 0) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(16,4)) END AS departure_delay_rate,
  CASE WHEN count(*) FILTER (WHERE is_cancelled = 0 AND is_diverted = 0) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(sum(is_arrival_delayed) AS HUGEINT)) * ((abs(CAST(sum(is_arrival_delayed) AS HUGEINT)) * 20000 + CAST(count(*) FILTER (WHERE is_cancelled = 0 AND is_diverted = 0) AS HUGEINT)) // (2 * CAST(count(*) FILTER (WHERE is_cancelled = 0 AND is_diverted = 0) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(16,4)) END AS arrival_delay_rate,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(sum(is_cancelled) AS HUGEINT)) * ((abs(CAST(sum(is_cancelled) AS HUGEINT)) * 20000 + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT)))) AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(16,4)) END AS cancel_rate,
  flight_date
FROM d LEFT JOIN a ON d.airline_code = a.airline_code
GROUP BY d.airline_code, a.airline_name, flight_date
