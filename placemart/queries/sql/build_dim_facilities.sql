SELECT facility_id, facility_type, facility_name, address, google_map_url, fid,
    min(extracted_at) OVER (PARTITION BY facility_id) AS first_seen_at,
    max(loaded_at) OVER (PARTITION BY facility_id) AS updated_at
FROM facility_sightings
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY recency DESC) = 1
