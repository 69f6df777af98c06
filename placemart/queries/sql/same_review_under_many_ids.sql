WITH worded AS (
    SELECT *, regexp_extract_all(review_text, '[^\pZ\t-\r\x{85}]+') AS words FROM build_fact_reviews
)
SELECT facility_id, review_id,
    first(review_id) OVER (alike ORDER BY regexp_full_match(review_id, '[0-9a-f]{64}'), review_id) AS keep_review_id,
    count(*) OVER alike AS group_size,
    review_id != keep_review_id AS is_duplicate
FROM worded
WHERE review_date IS NOT NULL AND len(words) > 0
WINDOW alike AS (PARTITION BY facility_id, review_date, rating, words)
QUALIFY group_size > 1
