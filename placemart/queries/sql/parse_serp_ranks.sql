SELECT
    list_filter(
        [m['facility_id'], m['place_id'], m['fid'], m['gid'], request ->> 'facility_id', m['url'], request ->> 'url'],
        lambda v: v != ''
    )[1] AS facility_id,
    review_id,
    element_no AS rank_position,
    list_path[3:] AS rank_source,
    coalesce(m['text'], m['review_text'], m['review'], m['snippet'], m['description']) AS review_text,
    coalesce(m['author_name'], m['author'], m['user.name'], m['name']) AS author_name,
    rating,
    request ->> 'url' AS request_url,
    request ->> 'zone' AS zone_name,
    extracted_at, loaded_at, source_run_id, raw_object_uri, payload_sha256,
    element::VARCHAR AS raw_rank_json
FROM review_objects
WHERE dataset_kind = 'serp_relevance' AND facility_id IS NOT NULL
