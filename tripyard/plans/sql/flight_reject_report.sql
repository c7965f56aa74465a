-- flight_reject_report: DuckDB statement over the raw tables, stating what the Spark job returns.
WITH f AS (
  SELECT airline, origin_airport,
    (year IS NULL OR month IS NULL OR day IS NULL OR airline IS NULL OR origin_airport IS NULL OR destination_airport IS NULL) AS missing,
    strftime(CASE WHEN regexp_full_match(concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0')), '\d{4}-\d{2}-\d{2}') THEN try_strptime(concat_ws('-', year, lpad(month, 2, '0'), lpad(day, 2, '0')), '%Y-%m-%d') END, '%Y-%m-%d') AS flight_date
  FROM flights
), al AS (SELECT DISTINCT iata_code FROM airlines WHERE iata_code IS NOT NULL AND iata_code <> ''),
ap AS (SELECT DISTINCT iata_code FROM airports WHERE iata_code IS NOT NULL AND iata_code <> ''),
c AS (
  SELECT
    count(*) FILTER (WHERE missing) AS missing_key,
    count(*) FILTER (WHERE NOT missing AND flight_date IS NULL) AS bad_date,
    count(*) FILTER (WHERE NOT missing AND airline NOT IN (SELECT iata_code FROM al)) AS unknown_airline,
    count(*) FILTER (WHERE NOT missing AND origin_airport NOT IN (SELECT iata_code FROM ap)) AS unknown_origin
  FROM f
)
SELECT 'missing_key' AS reason, CAST(missing_key AS BIGINT) AS row_cnt FROM c
UNION ALL SELECT 'bad_date', CAST(bad_date AS BIGINT) FROM c
UNION ALL SELECT 'unknown_airline', CAST(unknown_airline AS BIGINT) FROM c
UNION ALL SELECT 'unknown_origin', CAST(unknown_origin AS BIGINT) FROM c
