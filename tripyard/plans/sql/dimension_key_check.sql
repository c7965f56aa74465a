-- dimension_key_check: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT 'dim_airline_info' AS dimension, iata_code AS key_value, count(*) AS copies FROM airlines WHERE iata_code IS NOT NULL AND iata_code <> '' GROUP BY iata_code HAVING count(*) >= 2
UNION ALL
SELECT 'dim_airport_info', iata_code, count(*) FROM airports WHERE iata_code IS NOT NULL AND iata_code <> '' GROUP BY iata_code HAVING count(*) >= 2
UNION ALL
SELECT 'dim_taxi_zone', CAST(LocationID AS VARCHAR), count(*) FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY LocationID HAVING count(*) >= 2
