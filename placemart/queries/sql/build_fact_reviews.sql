SELECT review_id, facility_id, rating, review_text, review_date, extracted_at, loaded_at
FROM review_sightings
QUALIFY row_number() OVER (PARTITION BY facility_id, review_id ORDER BY recency DESC) = 1
