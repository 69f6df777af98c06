SELECT facility_id, review_id, min(missing_in) AS missing_in, count(*) AS row_count
FROM (
    SELECT facility_id, review_id, 'mart' AS missing_in FROM legacy_reviews
    UNION ALL SELECT facility_id, review_id, 'legacy' FROM build_fact_reviews
)
GROUP BY facility_id, review_id
HAVING count(DISTINCT missing_in) = 1
