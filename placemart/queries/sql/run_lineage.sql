WITH loaded AS (
    SELECT source_run_id, count(*) AS raw_rows, count(DISTINCT raw_object_uri) AS object_count,
        min(extracted_at) AS first_extracted_at, max(loaded_at) AS last_loaded_at
    FROM raw_loads WHERE raw_table = 'raw_reviews' GROUP BY ALL
), seen AS (
    SELECT source_run_id, [facility_id, review_id] AS review,
        extracted_at = min(extracted_at) OVER copies AS is_first, recency = max(recency) OVER copies AS wins
    FROM review_sightings WINDOW copies AS (PARTITION BY facility_id, review_id)
)
SELECT loaded.*, count(review) AS staged_rows, count(DISTINCT review) AS review_count,
    count(DISTINCT review) FILTER (is_first) AS discovered_count, count(DISTINCT review) FILTER (wins) AS winning_count
FROM loaded LEFT JOIN seen USING (source_run_id)
GROUP BY ALL
