WITH fetches AS (
    SELECT DISTINCT facility_id, review_id, extracted_at,
        extracted_at = min(extracted_at) OVER (PARTITION BY facility_id, review_id) AS is_new
    FROM parse_reviews
)
SELECT facility_id, date_trunc('month', extracted_at)::DATE AS extracted_month, count(*) AS fetched_count,
    count(*) FILTER (is_new) AS new_count, new_count / fetched_count AS new_share
FROM fetches
GROUP BY 1, 2
