SELECT source_run_id, raw_object_uri, element_no, facility_id, facility_type, facility_name, address, google_map_url,
    fid, extracted_at, loaded_at
FROM facility_sightings
