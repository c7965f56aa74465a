-- taxi_zone_flow: DuckDB statement over the raw tables, stating what the Spark job returns.
WITH p AS (
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS trip_cnt,
  CAST(sum(CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS distance, count(trip_distance) AS distance_n,
  sum(CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT) - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) AS seconds,
  CAST(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS amount, count(total_amount) AS amount_n
FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY 1, 2
), t AS (SELECT *, sum(trip_cnt) OVER (PARTITION BY pickup_location_id) AS all_cnt FROM p)
SELECT pickup_location_id, dropoff_location_id, trip_cnt,
  CASE WHEN CAST(all_cnt AS HUGEINT) <> 0 THEN CAST(sign(CAST(trip_cnt AS HUGEINT)) * ((abs(CAST(trip_cnt AS HUGEINT)) * 20000 + CAST(all_cnt AS HUGEINT)) // (2 * CAST(all_cnt AS HUGEINT))) AS DOUBLE) / 10000.0 END AS pickup_share,
  CASE WHEN CAST(distance_n * 1000000 AS HUGEINT) <> 0 THEN CAST(sign(CAST(distance AS HUGEINT)) * ((abs(CAST(distance AS HUGEINT)) * 200 + CAST(distance_n * 1000000 AS HUGEINT)) // (2 * CAST(distance_n * 1000000 AS HUGEINT))) AS DOUBLE) / 100.0 END AS avg_distance,
  CASE WHEN CAST(trip_cnt AS HUGEINT) <> 0 THEN CAST(sign(CAST(seconds AS HUGEINT)) * ((abs(CAST(seconds AS HUGEINT)) * 200 + CAST(trip_cnt AS HUGEINT)) // (2 * CAST(trip_cnt AS HUGEINT))) AS DOUBLE) / 100.0 END AS avg_duration_sec,
  CASE WHEN CAST(amount_n * 1000000 AS HUGEINT) <> 0 THEN CAST(sign(CAST(amount AS HUGEINT)) * ((abs(CAST(amount AS HUGEINT)) * 200 + CAST(amount_n * 1000000 AS HUGEINT)) // (2 * CAST(amount_n * 1000000 AS HUGEINT))) AS DOUBLE) / 100.0 END AS avg_amount
FROM t
