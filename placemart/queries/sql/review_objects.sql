-- Objects of review and search payloads, with their id, rating and date.
SELECT *,
    list_filter([m['review_id'], m['review_gid'], m['id'], content_hash], lambda v: v != '')[1] AS review_id,
    list_filter(
        [m['rating'], m['review_rating']],
        lambda v: regexp_full_match(v, ' *[+-]?\d+ *') AND try_cast(v AS BIGINT) IS NOT NULL
    )[1]::BIGINT AS rating,
    list_filter(
        [m['review_date'], left(m['timestamp'], 10), left(m['date'], 10)],
        lambda v: regexp_full_match(v, '\d{4}-\d{1,2}-\d{1,2}') AND try_cast(v AS DATE) IS NOT NULL
    )[1]::DATE AS review_date
FROM list_objects
WHERE dataset_kind != 'facilities'
