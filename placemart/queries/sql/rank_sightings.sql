-- Every ranked review. The sighting with the greatest `recency` wins.
SELECT facility_id, review_id, rank_position, rank_source, review_text, author_name, rating, extracted_at, loaded_at,
    struct_pack(extracted_at, loaded_at, height := -rank_position, source_run_id, raw_object_uri,
        content_hash := sha256(raw_rank_json)) AS recency
FROM parse_serp_ranks
