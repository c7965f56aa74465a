-- zone_dim: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones WHERE LocationID IS NOT NULL
