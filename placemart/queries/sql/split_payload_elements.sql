SELECT dataset_kind, source_run_id, raw_object_uri, extracted_at, loaded_at, element_no, content_hash
FROM list_objects
WHERE dataset_kind != 'serp_relevance'
