-- taxi_repeated_trip_keys: DuckDB statement over the raw tables, stating what the Spark job returns.
WITH o AS (
SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS biz_date
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT md5(concat_ws('|', CAST(o.VendorID AS VARCHAR), strftime(o.tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), strftime(o.tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), CAST(o.PULocationID AS VARCHAR), CAST(o.DOLocationID AS VARCHAR), CASE WHEN abs(o.total_amount) >= 1e7 OR (abs(o.total_amount) < 1e-3 AND o.total_amount <> 0) THEN CASE WHEN regexp_replace(CAST(CAST(CAST(o.total_amount AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', '') LIKE '%.' THEN regexp_replace(CAST(CAST(CAST(o.total_amount AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', '') || '0' ELSE regexp_replace(CAST(CAST(CAST(o.total_amount AS VARCHAR) AS DECIMAL(38,12)) AS VARCHAR), '0+$', '') END ELSE CAST(o.total_amount AS VARCHAR) END)) AS trip_id, min(o.biz_date) AS biz_date, count(*) AS copies
FROM o WHERE o.tpep_dropoff_datetime IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
