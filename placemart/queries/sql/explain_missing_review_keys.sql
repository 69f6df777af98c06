WITH keys AS (
    SELECT *,
        list_transform([facility_id, review_id], lambda id: nullif(regexp_replace(
            lower(regexp_replace(id, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')), '^0+(\d)', '\1'), '')) AS loose
    FROM (
        SELECT facility_id, review_id, row_count AS legacy_rows FROM list_missing_review_keys WHERE missing_in = 'mart'
        UNION ALL SELECT facility_id, review_id, 0 FROM build_fact_reviews
    )
), fits AS (
    SELECT missing.*, known.facility_id AS known_facility, known.review_id AS known_review,
        missing.loose[1] IS NOT DISTINCT FROM known.loose[1] AS same_facility
    FROM keys AS missing LEFT JOIN keys AS known ON missing.loose[2] = known.loose[2] AND known.legacy_rows = 0
    WHERE missing.legacy_rows > 0
    QUALIFY same_facility = max(same_facility) OVER (PARTITION BY missing.facility_id, missing.review_id)
)
SELECT facility_id, review_id, legacy_rows,
    CASE
        WHEN loose[2] IS NULL THEN 'no_review_id' WHEN count(known_review) = 0 THEN 'absent'
        WHEN count(*) > 1 THEN 'ambiguous' WHEN same_facility THEN 'respelled' ELSE 'other_facility'
    END AS cause,
    if(count(*) = 1, min(known_facility), NULL) AS suggested_facility_id,
    if(count(*) = 1, min(known_review), NULL) AS suggested_review_id
FROM fits
GROUP BY facility_id, review_id, legacy_rows, loose, same_facility
