-- airport_dim: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT iata_code AS airport_code, airport_name, city, state, country, CASE WHEN isnan(TRY_CAST(trim(latitude) AS DOUBLE)) OR isinf(TRY_CAST(trim(latitude) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude, CASE WHEN isnan(TRY_CAST(trim(longitude) AS DOUBLE)) OR isinf(TRY_CAST(trim(longitude) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude FROM airports WHERE iata_code IS NOT NULL AND iata_code <> ''
