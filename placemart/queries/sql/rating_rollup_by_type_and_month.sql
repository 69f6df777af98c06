WITH typed AS (
    SELECT facility_id, stars, coalesce(nullif(facility_type, ''), 'unknown') AS type_label,
        strftime(coalesce(review_date, extracted_at::DATE), '%Y-%m') AS month_label
    FROM starred_reviews LEFT JOIN build_dim_facilities USING (facility_id)
)
SELECT ['type_month', 'type', 'month', 'total'][grouping(type_label, month_label) + 1] AS grain,
    coalesce(type_label, 'all') AS facility_type, coalesce(month_label, 'all') AS review_month,
    count(*) AS review_count, count(DISTINCT facility_id) AS facility_count, count(stars) AS rated_count,
    sum(stars) / count(stars) AS avg_rating, sum((stars <= 2)::INT) / count(stars) AS low_share
FROM typed
GROUP BY CUBE (type_label, month_label)
HAVING count(*) > 0
