WITH rated AS (
    SELECT facility_id, count(stars) AS rated_count, sum(stars) / count(stars) AS avg_rating
    FROM starred_reviews GROUP BY ALL
)
SELECT facility_type,
    row_number() OVER (PARTITION BY facility_type ORDER BY avg_rating DESC, rated_count DESC, facility_id) AS type_rank,
    facility_id, facility_name, rated_count, avg_rating
FROM build_dim_facilities JOIN rated USING (facility_id)
WHERE facility_type != '' AND rated_count >= 5
QUALIFY type_rank <= 10
