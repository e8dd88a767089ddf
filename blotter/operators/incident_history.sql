-- needs: typed_feed_rows
-- Every version an incident has had in the fact table. For each of its landing dates, all rows landed by then
-- compete anew.
WITH dates AS (
    SELECT DISTINCT incident_key, extract_date AS landed FROM typed_feed_rows
),
ranked AS (
    SELECT d.landed, r.*, row_number() OVER (
        PARTITION BY d.incident_key, d.landed
        ORDER BY CASE WHEN r.jurisdiction IN ('fairfax', 'pwc') THEN r.severity_weight ELSE 0 END DESC,
                 CASE WHEN r.jurisdiction IN ('dc', 'fairfax') THEN r.reported_at ELSE r.occurred_at END DESC NULLS LAST,
                 r.extract_date DESC,
                 r.source_incident_id NULLS LAST, r.case_number NULLS LAST, r.occurred_at NULLS LAST,
                 r.occurred_end_at NULLS LAST, r.reported_at NULLS LAST, r.offense_raw NULLS LAST,
                 r.offense_category NULLS LAST, r.severity_weight NULLS LAST, r.block_address NULLS LAST,
                 r.city NULLS LAST, r.zip_code NULLS LAST, r.area_name NULLS LAST, r.latitude NULLS LAST,
                 r.longitude NULLS LAST, r.victims NULLS LAST, r.method NULLS LAST
    ) AS place
    FROM dates d JOIN typed_feed_rows r ON r.incident_key = d.incident_key AND r.extract_date <= d.landed
),
held AS (
    SELECT * EXCLUDE (place, loaded_at, extract_date, landed), landed AS valid_from,
           to_json(struct_pack(source_incident_id, case_number, occurred_at, occurred_end_at, reported_at, offense_raw,
                               offense_category, severity_weight, block_address, city, zip_code, area_name, latitude,
                               longitude, victims, method)) AS state
    FROM ranked WHERE place = 1
),
changes AS (
    SELECT *, lag(state) OVER (PARTITION BY incident_key ORDER BY valid_from) AS before FROM held
)
SELECT incident_key, jurisdiction, source_incident_id, case_number, occurred_at, occurred_end_at, reported_at,
       offense_raw, offense_category, severity_weight, block_address, city, zip_code, area_name, latitude, longitude,
       victims, method, CAST(row_number() OVER w AS INTEGER) AS revision, valid_from, lead(valid_from) OVER w AS valid_to
FROM changes
WHERE state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY incident_key ORDER BY valid_from)
