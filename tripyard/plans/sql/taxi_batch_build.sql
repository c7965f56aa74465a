-- taxi_batch_build: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT 'ods_yellow_taxi_trip' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS biz_date
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
) x
UNION ALL
SELECT 'ods_taxi_zone' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
SELECT * FROM taxi_zones WHERE LocationID IS NOT NULL
) x
UNION ALL
SELECT 'dim_taxi_zone' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones WHERE LocationID IS NOT NULL
) x
UNION ALL
SELECT 'dwd_taxi_trip_detail' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
) x
UNION ALL
SELECT 'dws_taxi_day_stat' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
SELECT biz_date, count(*) AS trip_cnt, count(*) FILTER (WHERE is_valid_amount = 1 AND is_valid_distance = 1 AND is_valid_location = 1) AS valid_trip_cnt,
  CASE WHEN 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(10000 AS HUGEINT)) // (2 * CAST(10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS total_amount,
  CASE WHEN count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_amount,
  CASE WHEN count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_distance,
  CASE WHEN count(trip_duration_sec) = 0 THEN NULL ELSE CAST((sign(CAST(sum(trip_duration_sec) AS HUGEINT)) * ((abs(CAST(sum(trip_duration_sec) AS HUGEINT)) * 200 + CAST(count(trip_duration_sec) AS HUGEINT)) // (2 * CAST(count(trip_duration_sec) AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_duration_sec,
  count(*) FILTER (WHERE is_valid_amount = 0 OR is_valid_distance = 0 OR is_valid_location = 0) AS abnormal_trip_cnt
FROM d GROUP BY biz_date
)
SELECT *, CASE WHEN trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(abnormal_trip_cnt AS HUGEINT)) * ((abs(CAST(abnormal_trip_cnt AS HUGEINT)) * 20000 + CAST(trip_cnt AS HUGEINT)) // (2 * CAST(trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS abnormal_rate FROM s
) x
UNION ALL
SELECT 'dws_pickup_zone_day_stat' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
)
SELECT biz_date, pickup_location_id, pickup_borough, pickup_zone, count(*) AS trip_cnt,
  CASE WHEN 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(10000 AS HUGEINT)) // (2 * CAST(10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS total_amount,
  CASE WHEN count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_amount
FROM d WHERE pickup_location_id IS NOT NULL GROUP BY biz_date, pickup_location_id, pickup_borough, pickup_zone
) x
UNION ALL
SELECT 'dws_pickup_hour_stat' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
)
SELECT *, CASE WHEN trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(abnormal_trip_cnt AS HUGEINT)) * ((abs(CAST(abnormal_trip_cnt AS HUGEINT)) * 20000 + CAST(trip_cnt AS HUGEINT)) // (2 * CAST(trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS abnormal_rate FROM s
) x
UNION ALL
SELECT 'ads_taxi_daily_overview' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
SELECT biz_date, count(*) AS trip_cnt, count(*) FILTER (WHERE is_valid_amount = 1 AND is_valid_distance = 1 AND is_valid_location = 1) AS valid_trip_cnt,
  CASE WHEN 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(10000 AS HUGEINT)) // (2 * CAST(10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS total_amount,
  CASE WHEN count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_amount,
  CASE WHEN count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_distance,
  CASE WHEN count(trip_duration_sec) = 0 THEN NULL ELSE CAST((sign(CAST(sum(trip_duration_sec) AS HUGEINT)) * ((abs(CAST(sum(trip_duration_sec) AS HUGEINT)) * 200 + CAST(count(trip_duration_sec) AS HUGEINT)) // (2 * CAST(count(trip_duration_sec) AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_duration_sec,
  count(*) FILTER (WHERE is_valid_amount = 0 OR is_valid_distance = 0 OR is_valid_location = 0) AS abnormal_trip_cnt
FROM d GROUP BY biz_date
)
SELECT *, CASE WHEN trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(abnormal_trip_cnt AS HUGEINT)) * ((abs(CAST(abnormal_trip_cnt AS HUGEINT)) * 20000 + CAST(trip_cnt AS HUGEINT)) // (2 * CAST(trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS abnormal_rate FROM s
) x
UNION ALL
SELECT 'ads_pickup_zone_top10' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
SELECT biz_date, pickup_location_id, pickup_borough, pickup_zone, count(*) AS trip_cnt,
  CASE WHEN 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(10000 AS HUGEINT)) // (2 * CAST(10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS total_amount,
  CASE WHEN count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 = 0 THEN NULL ELSE CAST((sign(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * ((abs(CAST(sum(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) AS HUGEINT)) * 200 + CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)) // (2 * CAST(count(CAST(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,4)) * 10000 AS BIGINT)) * 10000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_amount
FROM d WHERE pickup_location_id IS NOT NULL GROUP BY biz_date, pickup_location_id, pickup_borough, pickup_zone
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY biz_date ORDER BY trip_cnt DESC, total_amount DESC, pickup_location_id ASC NULLS FIRST, pickup_borough ASC NULLS FIRST, pickup_zone ASC NULLS FIRST) AS INTEGER) AS rank_no FROM s
)
SELECT * FROM r WHERE rank_no <= 10
) x
UNION ALL
SELECT 'ads_pickup_hour_trend' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
)
SELECT *, CASE WHEN trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(abnormal_trip_cnt AS HUGEINT)) * ((abs(CAST(abnormal_trip_cnt AS HUGEINT)) * 20000 + CAST(trip_cnt AS HUGEINT)) // (2 * CAST(trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS abnormal_rate FROM s
) x
UNION ALL
SELECT 'ads_taxi_quality_overview' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
), q AS (
SELECT biz_date, count(*) AS total_trip_cnt, count(*) FILTER (WHERE is_valid_amount = 1 AND is_valid_distance = 1 AND is_valid_location = 1) AS valid_trip_cnt, count(*) FILTER (WHERE is_valid_amount = 0 OR is_valid_distance = 0 OR is_valid_location = 0) AS invalid_trip_cnt,
  count(*) FILTER (WHERE is_valid_amount = 0) AS invalid_amount_cnt,
  count(*) FILTER (WHERE is_valid_distance = 0) AS invalid_distance_cnt,
  count(*) FILTER (WHERE is_valid_location = 0) AS invalid_location_cnt
FROM d GROUP BY biz_date
)
SELECT biz_date, total_trip_cnt, valid_trip_cnt, invalid_trip_cnt, invalid_amount_cnt, invalid_distance_cnt, invalid_location_cnt,
  CASE WHEN total_trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(invalid_amount_cnt AS HUGEINT)) * ((abs(CAST(invalid_amount_cnt AS HUGEINT)) * 20000 + CAST(total_trip_cnt AS HUGEINT)) // (2 * CAST(total_trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS invalid_amount_rate,
  CASE WHEN total_trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(invalid_distance_cnt AS HUGEINT)) * ((abs(CAST(invalid_distance_cnt AS HUGEINT)) * 20000 + CAST(total_trip_cnt AS HUGEINT)) // (2 * CAST(total_trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS invalid_distance_rate,
  CASE WHEN total_trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(invalid_location_cnt AS HUGEINT)) * ((abs(CAST(invalid_location_cnt AS HUGEINT)) * 20000 + CAST(total_trip_cnt AS HUGEINT)) // (2 * CAST(total_trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS invalid_location_rate,
  CASE WHEN total_trip_cnt = 0 THEN 0.0 ELSE CAST((sign(CAST(invalid_trip_cnt AS HUGEINT)) * ((abs(CAST(invalid_trip_cnt AS HUGEINT)) * 20000 + CAST(total_trip_cnt AS HUGEINT)) // (2 * CAST(total_trip_cnt AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS overall_invalid_rate
FROM q
) x
UNION ALL
SELECT 'ads_taxi_quality_rule_result' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM (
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
)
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
) x
