WITH base AS (
    SELECT facility_id, facility_type, facility_name, address, google_map_url, fid,
        min(extracted_at) OVER (PARTITION BY facility_id) AS first_seen_at,
        max(loaded_at) OVER (PARTITION BY facility_id) AS updated_at
    FROM facility_sightings
    WHERE loaded_at < TIMESTAMP '2026-04-01'
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY recency DESC) = 1
)
SELECT merged.*,
    CASE WHEN base.facility_id IS NULL THEN 'inserted' WHEN base IS DISTINCT FROM merged THEN 'updated' ELSE 'kept' END
        AS action
FROM build_dim_facilities AS merged LEFT JOIN base USING (facility_id)
