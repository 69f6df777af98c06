WITH positions AS (
    SELECT facility_id, rank_source, extracted_at, review_id, min(rank_position) AS place
    FROM parse_serp_ranks GROUP BY ALL
), steps AS (
    SELECT *,
        lag(extracted_at) OVER (PARTITION BY facility_id, rank_source ORDER BY extracted_at) AS previous_extracted_at
    FROM (SELECT DISTINCT facility_id, rank_source, extracted_at FROM positions)
    QUALIFY previous_extracted_at IS NOT NULL
), later AS (
    SELECT steps.*, review_id, place AS new_position
    FROM steps JOIN positions USING (facility_id, rank_source, extracted_at)
), earlier AS (
    SELECT steps.*, review_id, place AS old_position
    FROM steps JOIN (SELECT * RENAME (extracted_at AS previous_extracted_at) FROM positions)
        USING (facility_id, rank_source, previous_extracted_at)
)
SELECT facility_id, rank_source, extracted_at, review_id, previous_extracted_at, old_position, new_position,
    CASE
        WHEN old_position IS NULL THEN 'entered' WHEN new_position IS NULL THEN 'left'
        WHEN new_position < old_position THEN 'up' WHEN new_position > old_position THEN 'down' ELSE 'same'
    END AS movement
FROM earlier FULL JOIN later USING (facility_id, rank_source, extracted_at, previous_extracted_at, review_id)
