-- bike_message_quarantine: DuckDB statement over the raw tables, stating what the Spark job returns.
SELECT * FROM (
  SELECT msg_offset, timezone('UTC', received_at) AS received_at,
    CASE
      WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'not_json'
      WHEN (CASE WHEN regexp_full_match(json_extract_string(value, '$.event_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_event_time'
      WHEN json_type(value, '$.ride_duration_sec') IS NOT NULL AND json_type(value, '$.ride_duration_sec') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_duration'
    END AS reason,
    value
  FROM bike_messages
) WHERE reason IS NOT NULL
