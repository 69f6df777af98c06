WITH judged AS (
    SELECT raw_table, extracted_at::DATE AS extracted_date,
        CASE
            WHEN dataset_kind != own_kind THEN 'other_kind'
            WHEN coalesce(raw_payload, '') = '' THEN 'no_payload'
            WHEN document IS NULL THEN 'not_json'
            WHEN list_path IS NULL THEN 'no_list'
            WHEN len(elements) = 0 THEN 'empty_list'
            ELSE 'parsed'
        END AS outcome,
        count(*) AS payload_count, sum(len(elements))::BIGINT AS element_count
    FROM payload_lists GROUP BY ALL
), staged AS (
    SELECT raw_table, extracted_at::DATE AS extracted_date, 'parsed' AS outcome, count(*) AS staged_count
    FROM (
        SELECT 'raw_reviews' AS raw_table, extracted_at FROM parse_reviews
        UNION ALL SELECT 'raw_facilities', extracted_at FROM parse_facilities
        UNION ALL SELECT 'raw_serp_responses', extracted_at FROM parse_serp_ranks
    )
    GROUP BY ALL
)
SELECT raw_table, extracted_date, outcome, payload_count,
    if(outcome = 'parsed', element_count, 0) AS element_count, coalesce(staged_count, 0) AS staged_count
FROM judged LEFT JOIN staged USING (raw_table, extracted_date, outcome)
