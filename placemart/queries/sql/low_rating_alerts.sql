WITH bad AS (
    SELECT facility_id, date_trunc('month', review_date)::DATE AS review_month, review_id, min(extracted_at) AS seen_at
    FROM parse_reviews WHERE rating IN (1, 2) AND review_date IS NOT NULL GROUP BY ALL
)
SELECT facility_id, review_month, count(*) AS bad_review_count, list(seen_at ORDER BY seen_at)[3] AS reached_at
FROM bad
GROUP BY ALL
HAVING count(*) >= 3
