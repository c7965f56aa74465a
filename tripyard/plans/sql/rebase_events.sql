-- rebase_events: DuckDB statement over the raw tables, stating what the Spark job returns.
WITH e AS (
SELECT msg_offset, timezone('UTC', received_at) AS received_at,
  json_extract_string(value, '$.trip_id') AS trip_id,
  json_extract_string(value, '$.company_id') AS company_id,
  json_extract_string(value, '$.user_id') AS user_id,
  json_extract_string(value, '$.start_time') AS start_time,
  json_extract_string(value, '$.end_time') AS end_time,
  json_extract_string(value, '$.event_time') AS event_time,
  CASE WHEN json_type(value, '$.start_lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.start_lng') AS DOUBLE) END AS start_lng,
  CASE WHEN json_type(value, '$.start_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.start_lat') AS DOUBLE) END AS start_lat,
  CASE WHEN json_type(value, '$.end_lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.end_lng') AS DOUBLE) END AS end_lng,
  CASE WHEN json_type(value, '$.end_lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.end_lat') AS DOUBLE) END AS end_lat,
  CASE WHEN json_type(value, '$.ride_duration_sec') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.ride_duration_sec') AS INTEGER) END AS ride_duration_sec,
  json_extract_string(value, '$.start_grid') AS start_grid,
  json_extract_string(value, '$.end_grid') AS end_grid,
  json_extract_string(value, '$.coord_sys') AS coord_sys,
  json_extract_string(value, '$.event_date') AS event_date,
  CASE WHEN regexp_full_match(json_extract_string(value, '$.event_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%d %H:%M:%S') END AS rt
FROM bike_messages
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), r AS (
  SELECT * FROM e WHERE trip_id IS NOT NULL AND rt IS NOT NULL AND ride_duration_sec IS NOT NULL
), m AS (SELECT min(epoch_us(rt)) AS m FROM r),
t AS (
  SELECT r.*, epoch_us(TIMESTAMP '2030-01-01 00:00:00') + CAST(round((epoch_us(r.rt) - m.m) / 60.0) AS BIGINT) AS t_us FROM r, m
)
SELECT msg_offset,
  md5(trip_id || '|1|' || strftime(make_timestamp(t_us), '%Y-%m-%dT%H:%M:%S') || CASE WHEN t_us % 1000000 <> 0 THEN '.' || lpad(CAST(t_us % 1000000 AS VARCHAR), 6, '0') ELSE '' END) AS trip_id,
  company_id, user_id,
  strftime(make_timestamp(t_us), '%Y-%m-%d %H:%M:%S') AS start_time,
  strftime(make_timestamp(t_us + CAST(ride_duration_sec AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS end_time,
  strftime(make_timestamp(t_us), '%Y-%m-%d %H:%M:%S') AS event_time,
  start_lng, start_lat, end_lng, end_lat, ride_duration_sec, start_grid, end_grid, coord_sys,
  strftime(make_timestamp(t_us), '%Y-%m-%d') AS event_date
FROM t
