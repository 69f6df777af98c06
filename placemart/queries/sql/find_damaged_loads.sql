WITH checked AS (
    SELECT raw_table, raw_object_uri, regexp_replace(coalesce(raw_payload, ''), '^\x{FEFF}', '') AS payload_text,
        lower(nullif(payload_sha256, '')) IN (sha256(payload_text), sha256(chr(65279) || payload_text)) AS intact
    FROM raw_loads
)
SELECT raw_table, raw_object_uri, count(*) AS load_count, count(*) FILTER (NOT intact) AS damaged_count,
    count(*) FILTER (intact) = 0 AS needs_replay
FROM checked
GROUP BY ALL
HAVING damaged_count > 0
