WITH keyed AS (
    SELECT key, count(*) FILTER (is_legacy) AS legacy_rows, count(*) FILTER (NOT is_legacy) AS mart_rows
    FROM (
        SELECT facility_id AS key, true AS is_legacy
        FROM legacy_facilities
        UNION ALL
        SELECT facility_id, false
        FROM build_dim_facilities
    )
    GROUP BY key
)
SELECT coalesce(sum(legacy_rows), 0)::BIGINT AS legacy_row_count,
    coalesce(sum(mart_rows), 0)::BIGINT AS mart_row_count,
    count(key) FILTER (legacy_rows > 0) AS legacy_distinct_key_count,
    count(key) FILTER (mart_rows > 0) AS mart_distinct_key_count,
    count(*) FILTER (mart_rows = 0) AS missing_in_mart_count,
    count(*) FILTER (legacy_rows = 0) AS missing_in_legacy_count,
    coalesce(list(key ORDER BY key NULLS FIRST) FILTER (mart_rows = 0), [])[:20] AS missing_in_mart_sample,
    coalesce(list(key ORDER BY key NULLS FIRST) FILTER (legacy_rows = 0), [])[:20] AS missing_in_legacy_sample,
    missing_in_mart_count + missing_in_legacy_count > 0 AS has_diff
FROM keyed
