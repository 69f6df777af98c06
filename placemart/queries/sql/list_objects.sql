-- Each object in a list, with its content hash and a map `m` from dotted paths to its scalar members.
SELECT *,
    sha256(element::VARCHAR) AS content_hash,
    map_from_entries(list_transform(
        ['review_id', 'review_gid', 'id', 'facility_id', 'place_id', 'fid', 'gid', 'url', 'input.facility_id',
            'input.place_id', 'input.fid', 'input.gid', 'input.url', 'rating', 'review_rating', 'text', 'review_text',
            'review', 'comment', 'snippet', 'description', 'review_date', 'timestamp', 'date', 'author_name', 'author',
            'user.name', 'name', 'facility_name', 'title', 'facility_type', 'category', 'type', 'address',
            'full_address', 'google_map_url', 'maps_url'],
        lambda path: (path, CASE WHEN json_type(element, '$.' || path) NOT IN ('OBJECT', 'ARRAY')
            THEN json_extract_string(element, '$.' || path) END)
    )) AS m
FROM (
    SELECT raw_table, dataset_kind, source_run_id, raw_object_uri, payload_sha256, extracted_at, loaded_at, list_path,
        document -> 'request' AS request, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
    FROM payload_lists
    WHERE dataset_kind = own_kind
)
WHERE json_type(element) = 'OBJECT'
