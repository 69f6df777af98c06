WITH base AS (
    SELECT review_id, facility_id, rating, review_text, review_date, extracted_at, loaded_at
    FROM review_sightings
    WHERE loaded_at < TIMESTAMP '2026-04-01'
    QUALIFY row_number() OVER (PARTITION BY facility_id, review_id ORDER BY recency DESC) = 1
)
SELECT merged.*,
    CASE WHEN base.review_id IS NULL THEN 'inserted' WHEN base IS DISTINCT FROM merged THEN 'updated' ELSE 'kept' END
        AS action
FROM build_fact_reviews AS merged LEFT JOIN base USING (facility_id, review_id)
