WITH base AS (
    SELECT * EXCLUDE (recency)
    FROM rank_sightings
    WHERE loaded_at < TIMESTAMP '2026-04-01'
    QUALIFY row_number() OVER (PARTITION BY facility_id, review_id, rank_source ORDER BY recency DESC) = 1
        AND rank_position <= 10
)
SELECT merged.*,
    CASE WHEN base.review_id IS NULL THEN 'inserted' WHEN base IS DISTINCT FROM merged THEN 'updated' ELSE 'kept' END
        AS action
FROM finalize_relevance_ranks AS merged LEFT JOIN base USING (facility_id, review_id, rank_source)
UNION ALL
SELECT *, 'deleted' FROM base ANTI JOIN finalize_relevance_ranks USING (facility_id, review_id, rank_source)
