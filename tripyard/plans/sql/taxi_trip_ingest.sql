-- taxi_trip_ingest: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS biz_date
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
