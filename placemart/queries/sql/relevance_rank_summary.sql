WITH ranked AS (
    SELECT *, if(rating BETWEEN 1 AND 5, rating, NULL) AS stars,
        max(extracted_at) OVER (PARTITION BY facility_id, rank_source) AS latest_extracted_at
    FROM finalize_relevance_ranks
), overall AS (
    SELECT facility_id, sum(stars) / count(stars) AS overall_avg_rating FROM starred_reviews GROUP BY ALL
)
SELECT facility_id, rank_source, count(*) AS ranked_count, latest_extracted_at,
    count(*) FILTER (ranked.extracted_at < latest_extracted_at) AS stale_count,
    count(review.review_id) AS matched_count, sum(stars) / count(stars) AS ranked_avg_rating, overall_avg_rating
FROM ranked
LEFT JOIN build_fact_reviews AS review USING (facility_id, review_id)
LEFT JOIN overall USING (facility_id)
GROUP BY ALL
