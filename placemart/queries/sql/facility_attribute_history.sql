WITH kept AS (
    SELECT facility_id, extracted_at, struct_pack(facility_type, facility_name, address) AS attributes
    FROM facility_sightings
    QUALIFY row_number() OVER (PARTITION BY facility_id, extracted_at ORDER BY recency DESC) = 1
), marked AS (
    SELECT *,
        attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY facility_id ORDER BY extracted_at) AS changed
    FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY facility_id ORDER BY extracted_at) AS version_no FROM marked
)
SELECT facility_id, version_no, attributes.facility_type, attributes.facility_name, attributes.address,
    min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER (PARTITION BY facility_id ORDER BY version_no) AS valid_to,
    count(*) AS sighting_count
FROM numbered
GROUP BY facility_id, version_no, attributes
