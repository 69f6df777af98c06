-- Each raw row with its JSON document, the path of its list, and the list's elements.
SELECT *,
    regexp_replace(raw_payload, '^\x{FEFF}', '') AS payload_text,
    CASE WHEN json_valid(payload_text) THEN payload_text END AS document,
    list_filter(
        CASE own_kind
            WHEN 'serp_relevance' THEN ['$.response.reviews', '$.response.place.reviews', '$.response.organic',
                '$.response.results', '$.response.data', '$.response']
            ELSE ['$.data', '$']
        END,
        lambda path: json_type(document, path) = 'ARRAY'
    )[1] AS list_path,
    json_extract(json_extract(document, list_path), '$[*]') AS elements
FROM raw_loads
