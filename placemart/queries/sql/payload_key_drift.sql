WITH members AS (
    SELECT dataset_kind, date_trunc('month', extracted_at)::DATE AS extracted_month, extracted_at, element,
        count(*) OVER (PARTITION BY dataset_kind, extracted_month) AS all_objects,
        unnest(json_keys(element)) AS member_name
    FROM list_objects WHERE dataset_kind != 'serp_relevance'
)
SELECT dataset_kind, extracted_month, member_name,
    CASE json_type(element -> member_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE 'null'
    END AS json_type,
    count(*) AS object_count, count(*) / max(all_objects) AS share,
    min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM members
GROUP BY ALL
