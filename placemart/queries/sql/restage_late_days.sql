WITH loads AS (
    SELECT extracted_at::DATE AS extracted_date, max(loaded_at) >= TIMESTAMP '2026-04-25' AS rewritten
    FROM raw_loads WHERE raw_table = 'raw_reviews' AND dataset_kind = 'reviews' GROUP BY 1
)
SELECT extracted_date,
    count(*) FILTER (loaded_at < TIMESTAMP '2026-04-25') AS rows_before,
    count(loaded_at) AS rows_after,
    rewritten
FROM loads LEFT JOIN parse_reviews ON extracted_at::DATE = extracted_date
GROUP BY ALL
