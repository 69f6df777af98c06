-- Every fetched facility record. The sighting with the greatest `recency` wins.
SELECT *,
    list_filter([m['facility_id'], m['place_id'], m['fid'], m['gid'], m['url'], content_hash], lambda v: v != '')[1]
        AS facility_id,
    coalesce(m['facility_type'], m['category'], m['type']) AS facility_type,
    coalesce(m['facility_name'], m['name'], m['title']) AS facility_name,
    coalesce(m['address'], m['full_address']) AS address,
    coalesce(m['google_map_url'], m['url'], m['maps_url']) AS google_map_url,
    coalesce(m['fid'], m['place_id'], m['gid']) AS fid,
    struct_pack(extracted_at, loaded_at, source_run_id, raw_object_uri, element_no, content_hash) AS recency
FROM list_objects
WHERE dataset_kind = 'facilities'
