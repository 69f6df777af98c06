SELECT source_run_id, raw_object_uri, payload_sha256, element_no, review_id, facility_id, rating, review_text,
    review_date, extracted_at, loaded_at, element::VARCHAR AS raw_review_json
FROM review_sightings
