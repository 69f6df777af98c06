WITH compared AS (
    SELECT csv_path,
        mart.review_id IS NOT NULL AS is_match,
        try_cast(regexp_extract(legacy.rating, '^(\d{1,9})(\.0)?$', 1) AS BIGINT) IS DISTINCT FROM mart.rating
            AS rating_differs,
        try_cast(regexp_extract(replace(legacy.review_date, '/', '-'), '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE)
            IS DISTINCT FROM mart.review_date AS date_differs,
        regexp_extract_all(coalesce(legacy.review_text, ''), '[^\pZ\t-\r\x{85}]+')
            != regexp_extract_all(coalesce(mart.review_text, ''), '[^\pZ\t-\r\x{85}]+') AS text_differs
    FROM legacy_reviews AS legacy LEFT JOIN build_fact_reviews AS mart USING (facility_id, review_id)
)
SELECT csv_path,
    count(*) AS legacy_rows,
    count(*) FILTER (is_match) AS matched_rows,
    count(*) FILTER (is_match AND rating_differs) AS rating_diffs,
    count(*) FILTER (is_match AND date_differs) AS date_diffs,
    count(*) FILTER (is_match AND text_differs) AS text_diffs,
    count(*) FILTER (is_match AND NOT (rating_differs OR date_differs OR text_differs)) AS equal_rows
FROM compared
GROUP BY csv_path
