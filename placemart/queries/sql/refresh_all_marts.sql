SELECT 'raw_reviews_parsed' AS table_name, count(*) AS row_count, count(DISTINCT facility_id) AS facility_count,
    max(loaded_at) AS latest_loaded_at
FROM parse_reviews
UNION ALL
SELECT 'dim_facilities', count(*), count(DISTINCT facility_id), max(updated_at) FROM build_dim_facilities
UNION ALL
SELECT 'raw_serp_relevance_parsed', count(*), count(DISTINCT facility_id), max(loaded_at) FROM parse_serp_ranks
UNION ALL
SELECT 'fact_reviews', count(*), count(DISTINCT facility_id), max(loaded_at) FROM build_fact_reviews
UNION ALL
SELECT 'fact_review_relevance_ranks', count(*), count(DISTINCT facility_id), max(loaded_at)
FROM build_fact_relevance_ranks
