SELECT facility_id, review_id, index AS target_index, facility_name, review.rating, review_date, rank_position,
    rank_source, ranked.extracted_at AS ranked_at
FROM recent_reviews AS review
JOIN build_serp_targets USING (facility_id)
LEFT JOIN build_dim_facilities USING (facility_id)
LEFT JOIN finalize_relevance_ranks AS ranked USING (facility_id, review_id)
QUALIFY row_number() OVER (PARTITION BY facility_id, review_id ORDER BY rank_position, rank_source) = 1
