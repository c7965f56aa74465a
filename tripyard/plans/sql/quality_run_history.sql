-- quality_run_history: DuckDB statement over the raw tables, stating what the Spark job returns.
WITH d AS (
WITH o AS (
SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS biz_date
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
), z AS (
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones WHERE LocationID IS NOT NULL
)
SELECT md5(concat_ws('|', CAST(o.VendorID AS VARCHAR), strftime(o.tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), strftime(o.tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), CAST(o.PULocationID AS VARCHAR), CAST(o.DOLocationID AS VARCHAR), CASE WHEN abs(o.total_amount) >= 1e7 OR (abs(o.total_amount) < 1e-3 AND o.total_amount <> 0) THEN CASE WHEN regexp_replace(CAST(CAST(CAST(o.total_amount AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', '') LIKE '%.' THEN regexp_replace(CAST(CAST(CAST(o.total_amount AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', '') || '0' ELSE regexp_replace(CAST(CAST(CAST(o.total_amount AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', '') END ELSE CAST(o.total_amount AS VARCHAR) END)) AS trip_id,
  o.VendorID AS vendor_id, o.tpep_pickup_datetime AS pickup_time, o.tpep_dropoff_datetime AS dropoff_time, o.biz_date,
  CAST(hour(o.tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  o.PULocationID AS pickup_location_id, o.DOLocationID AS dropoff_location_id,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  o.passenger_count, o.trip_distance,
  CAST(epoch(o.tpep_dropoff_datetime) AS BIGINT) - CAST(epoch(o.tpep_pickup_datetime) AS BIGINT) AS trip_duration_sec,
  o.fare_amount, o.total_amount, o.payment_type,
  CASE WHEN o.fare_amount >= 0 AND o.total_amount >= 0 THEN 1 ELSE 0 END AS is_valid_amount,
  CASE WHEN o.trip_distance >= 0 THEN 1 ELSE 0 END AS is_valid_distance,
  CASE WHEN pz.location_id IS NOT NULL AND dz.location_id IS NOT NULL THEN 1 ELSE 0 END AS is_valid_location
FROM o
LEFT JOIN z pz ON o.PULocationID = pz.location_id
LEFT JOIN z dz ON o.DOLocationID = dz.location_id
WHERE o.tpep_dropoff_datetime IS NOT NULL AND o.biz_date IS NOT NULL
), r AS (
SELECT biz_date, rule_name, rule_target,
  CASE WHEN failed_count = 0 THEN 'passed' ELSE 'failed' END AS check_status,
  CAST(failed_count AS BIGINT) AS failed_count, CAST(total_count AS BIGINT) AS total_count,
  CASE WHEN total_count = 0 THEN 0.0 ELSE CAST((sign(CAST(failed_count AS HUGEINT)) * ((abs(CAST(failed_count AS HUGEINT)) * 20000 + CAST(total_count AS HUGEINT)) // (2 * CAST(total_count AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS failed_rate, expected_value
FROM (
  SELECT biz_date, 'non_negative' AS rule_name, 'fare_amount,total_amount' AS rule_target, count(*) FILTER (WHERE is_valid_amount = 0) AS failed_count, count(*) AS total_count, 'fare_amount >= 0 and total_amount >= 0' AS expected_value FROM d GROUP BY biz_date
  UNION ALL
  SELECT biz_date, 'non_negative', 'trip_distance', count(*) FILTER (WHERE is_valid_distance = 0), count(*), 'trip_distance >= 0' FROM d GROUP BY biz_date
  UNION ALL
  SELECT biz_date, 'fk_exists', 'PULocationID,DOLocationID', count(*) FILTER (WHERE is_valid_location = 0), count(*), 'pickup and dropoff location exist in dim_taxi_zone' FROM d GROUP BY biz_date
) r
)
SELECT run_id, run_at, CAST(count(*) AS BIGINT) AS result_rows, CAST(count(*) FILTER (WHERE check_status = 'failed') AS BIGINT) AS failed_rules
FROM (SELECT 'r2' AS run_id, TIMESTAMP '2025-02-02 02:00:00' AS run_at, * FROM r UNION ALL SELECT 'r1', TIMESTAMP '2025-02-01 02:00:00', * FROM r) h
GROUP BY run_id, run_at ORDER BY run_at DESC LIMIT 5
