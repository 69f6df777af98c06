SELECT facility_id, facility_name, facility_type,
    count(review_id) AS review_count,
    [count(*) FILTER (stars = 1), count(*) FILTER (stars = 2), count(*) FILTER (stars = 3), count(*) FILTER (stars = 4),
        count(*) FILTER (stars = 5)] AS star_counts,
    sum(stars) / count(stars) AS avg_rating,
    count(*) FILTER (regexp_matches(review_text, '[^\pZ\t-\r\x{85}]')) AS text_count,
    min(review_date) AS first_review_date,
    max(review_date) AS last_review_date
FROM build_dim_facilities FULL JOIN starred_reviews USING (facility_id)
GROUP BY ALL
