SELECT * EXCLUDE (recency)
FROM rank_sightings
QUALIFY row_number() OVER (PARTITION BY facility_id, review_id, rank_source ORDER BY recency DESC) = 1
