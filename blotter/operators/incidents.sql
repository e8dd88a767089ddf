-- needs: typed_feed_rows
-- Reference SQL (DuckDB) for the deduplicated incident fact table: per incident_key, the version first
-- in its feed's dedupe order. Ties break on the newer extract_date, then on the greater payload,
-- column by column (NULL lowest), like the Spark build.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY incident_key
        ORDER BY CASE WHEN jurisdiction IN ('fairfax', 'pwc') THEN severity_weight ELSE 0 END DESC,
                 CASE WHEN jurisdiction IN ('dc', 'fairfax') THEN reported_at ELSE occurred_at END DESC NULLS LAST,
                 extract_date DESC NULLS LAST,
                 jurisdiction DESC NULLS LAST, source_incident_id DESC NULLS LAST, case_number DESC NULLS LAST,
                 occurred_at DESC NULLS LAST, occurred_end_at DESC NULLS LAST, reported_at DESC NULLS LAST,
                 offense_raw DESC NULLS LAST, offense_category DESC NULLS LAST, severity_weight DESC NULLS LAST,
                 block_address DESC NULLS LAST, city DESC NULLS LAST, zip_code DESC NULLS LAST,
                 area_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                 victims DESC NULLS LAST, method DESC NULLS LAST
    ) AS rn
    FROM typed_feed_rows
)
SELECT incident_key, jurisdiction, source_incident_id, case_number, occurred_at, occurred_end_at, reported_at,
       offense_raw, offense_category, severity_weight, block_address, city, zip_code, area_name,
       latitude, longitude, victims, method, loaded_at
FROM ranked
WHERE rn = 1
