SELECT DISTINCT facility_id, review_date,
    count(*) OVER (PARTITION BY facility_id, review_date) AS day_count,
    count(*) OVER recent AS window_count, sum(stars) OVER recent / window_count AS window_avg,
    count(*) OVER so_far AS running_count, sum(stars) OVER so_far / running_count AS running_avg
FROM starred_reviews
WHERE review_date IS NOT NULL AND stars IS NOT NULL
WINDOW so_far AS (PARTITION BY facility_id ORDER BY review_date),
    recent AS (PARTITION BY facility_id ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING)
