-- bike_end_heat_5m: DuckDB statement over the raw tables, stating what the Spark job returns.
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
)
SELECT time_bucket(INTERVAL '5 minutes', rt) AS window_start, time_bucket(INTERVAL '5 minutes', rt) + INTERVAL '5 minutes' AS window_end,
  end_grid, CASE WHEN count(CAST(CAST(CAST(end_lng AS VARCHAR) AS DECIMAL(38,8)) * 100000000 AS BIGINT)) > 0 THEN CAST(sum(CAST(CAST(CAST(end_lng AS VARCHAR) AS DECIMAL(38,8)) * 100000000 AS BIGINT)) AS DOUBLE) / (CAST(count(CAST(CAST(CAST(end_lng AS VARCHAR) AS DECIMAL(38,8)) * 100000000 AS BIGINT)) AS DOUBLE) * 100000000.0) END AS center_lng, CASE WHEN count(CAST(CAST(CAST(end_lat AS VARCHAR) AS DECIMAL(38,8)) * 100000000 AS BIGINT)) > 0 THEN CAST(sum(CAST(CAST(CAST(end_lat AS VARCHAR) AS DECIMAL(38,8)) * 100000000 AS BIGINT)) AS DOUBLE) / (CAST(count(CAST(CAST(CAST(end_lat AS VARCHAR) AS DECIMAL(38,8)) * 100000000 AS BIGINT)) AS DOUBLE) * 100000000.0) END AS center_lat,
  count(*) AS trip_cnt, count(DISTINCT user_id) AS uv
FROM e WHERE rt IS NOT NULL AND end_grid IS NOT NULL GROUP BY 1, 2, 3
