SELECT source_run_id, raw_object_uri, dataset_kind, extracted_at,
    coalesce(sha256(regexp_replace(raw_payload, '^\x{FEFF}', '')), '') AS text_sha256,
    count(*) AS load_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS loaded_at
FROM raw_loads
WHERE raw_table = 'raw_reviews'
GROUP BY ALL
