-- Every row of the three raw tables, with the table's name and the dataset kind that it is meant for.
SELECT * REPLACE (extracted_at AT TIME ZONE 'UTC' AS extracted_at, loaded_at AT TIME ZONE 'UTC' AS loaded_at)
FROM (
    SELECT 'raw_reviews' AS raw_table, 'reviews' AS own_kind, * FROM raw_reviews
    UNION ALL SELECT 'raw_facilities', 'facilities', * FROM raw_facilities
    UNION ALL SELECT 'raw_serp_responses', 'serp_relevance', * FROM raw_serp_responses
)
