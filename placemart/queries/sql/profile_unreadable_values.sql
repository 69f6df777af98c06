WITH lost AS (
    SELECT 'rating' AS field, coalesce(element ->> 'rating', element ->> 'review_rating') AS written, extracted_at
    FROM review_objects WHERE dataset_kind = 'reviews' AND rating IS NULL
    UNION ALL
    SELECT 'review_date', coalesce(element ->> 'review_date', element ->> 'timestamp', element ->> 'date'), extracted_at
    FROM review_objects WHERE dataset_kind = 'reviews' AND review_date IS NULL
)
SELECT field, regexp_replace(written, '\d+', '9', 'g') AS shape, count(*) AS object_count, min(written) AS example,
    min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM lost
WHERE written IS NOT NULL
GROUP BY ALL
