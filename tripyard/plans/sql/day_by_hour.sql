-- day_by_hour: DuckDB statement over the raw tables, stating what the Spark job returns.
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
), s AS (
SELECT biz_date, pickup_hour, count(*) AS trip_cnt, count(*) FILTER (WHERE is_valid_amount = 1 AND is_valid_distance = 1 AND is_valid_location = 1) AS valid_trip_cnt,
  CASE WHEN 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(10000 AS HUGEINT)) // (2 * CAST(10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS total_amount,
  CASE WHEN count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_amount,
  CASE WHEN count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_distance,
  count(*) FILTER (WHERE is_valid_amount = 0 OR is_valid_distance = 0 OR is_valid_location = 0) AS abnormal_trip_cnt
FROM d WHERE pickup_hour IS NOT NULL GROUP BY biz_date, pickup_hour
), tr AS (SELECT *, CASE WHEN trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(abnormal_trip_cnt AS HUGEINT)) * ((abs(CAST(abnormal_trip_cnt AS HUGEINT)) * 20000 + CAST(trip_cnt AS HUGEINT)) // (2 * CAST(trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS abnormal_rate FROM s)
SELECT biz_date, pickup_hour, trip_cnt, abnormal_rate FROM tr WHERE biz_date = DATE '2025-01-15' ORDER BY pickup_hour LIMIT 24
