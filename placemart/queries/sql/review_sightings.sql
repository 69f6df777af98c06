-- Every fetched review that names a facility. The sighting with the greatest `recency` wins.
SELECT *,
    list_filter(
        [m['facility_id'], m['place_id'], m['fid'], m['gid'], m['input.facility_id'], m['input.place_id'],
            m['input.fid'], m['input.gid'], m['input.url'], m['url']],
        lambda v: v != ''
    )[1] AS facility_id,
    coalesce(m['text'], m['review_text'], m['review'], m['comment']) AS review_text,
    coalesce(nullif(m['input.url'], ''), nullif(m['url'], '')) AS review_url,
    struct_pack(extracted_at, loaded_at, source_run_id, raw_object_uri, element_no, content_hash) AS recency
FROM review_objects
WHERE dataset_kind = 'reviews' AND facility_id IS NOT NULL
