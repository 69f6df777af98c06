WITH kept AS (
    SELECT * FROM review_sightings
    QUALIFY row_number() OVER (PARTITION BY facility_id, review_id, extracted_at ORDER BY recency DESC) = 1
)
SELECT facility_id, review_id, extracted_at, lag(extracted_at) OVER fetches AS previous_extracted_at,
    lag(rating) OVER fetches AS old_rating, rating AS new_rating,
    review_text IS DISTINCT FROM lag(review_text) OVER fetches AS text_changed
FROM kept
WINDOW fetches AS (PARTITION BY facility_id, review_id ORDER BY extracted_at)
QUALIFY previous_extracted_at IS NOT NULL AND (text_changed OR old_rating IS DISTINCT FROM new_rating)
