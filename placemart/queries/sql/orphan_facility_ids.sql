SELECT facility_id,
    count(*) FILTER (is_review) AS review_count,
    count(*) FILTER (NOT is_review) AS rank_count,
    max(extracted_at) AS last_extracted_at,
    (SELECT min(known.facility_id) FROM build_dim_facilities AS known WHERE used.facility_id IN (fid, google_map_url))
        AS suggested_facility_id
FROM (
    SELECT facility_id, extracted_at, true AS is_review FROM build_fact_reviews
    UNION ALL SELECT facility_id, extracted_at, false FROM build_fact_relevance_ranks
) AS used
ANTI JOIN build_dim_facilities USING (facility_id)
GROUP BY facility_id
