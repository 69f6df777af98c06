WITH activity AS (
    SELECT facility_id, max(extracted_at) AS fetched_at, count(*) AS reviews FROM recent_reviews GROUP BY ALL
), seen AS (
    SELECT facility_id, arg_max(review_url, recency) AS review_url
    FROM review_sightings WHERE review_url IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT activity.*,
        coalesce(nullif(google_map_url, ''), review_url, if(starts_with(facility_id, 'http'), facility_id, NULL)) AS url
    FROM activity LEFT JOIN build_dim_facilities USING (facility_id) LEFT JOIN seen USING (facility_id)
)
SELECT row_number() OVER (ORDER BY fetched_at DESC, reviews DESC, facility_id) AS index, facility_id, url
FROM candidates
WHERE url IS NOT NULL
