-- taxi_dropped_rows: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT 'no_pickup_time' AS reason, CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS row_cnt FROM taxi_trips
UNION ALL
SELECT 'no_dropoff_time', CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NULL) AS BIGINT) FROM taxi_trips
