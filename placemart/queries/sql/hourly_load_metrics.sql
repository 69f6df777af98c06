SELECT raw_table, date_trunc('hour', extracted_at) AS hour_start,
    count(*) AS load_count,
    count(*) FILTER (loaded_at > extracted_at + INTERVAL 1 HOUR) AS late_count,
    count(*) FILTER (coalesce(raw_payload, '') = '') AS empty_count,
    coalesce(sum(strlen(raw_payload)), 0)::BIGINT AS payload_bytes,
    max(loaded_at) AS last_loaded_at
FROM raw_loads
GROUP BY ALL
