-- airline_dim: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT iata_code AS airline_code, airline_name FROM airlines WHERE iata_code IS NOT NULL AND iata_code <> ''
