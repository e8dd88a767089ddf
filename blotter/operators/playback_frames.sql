-- Geocoded recent incidents on each of the 30 days ending at the newest recent incident.
WITH r AS (
    SELECT *, strftime(occurred_at, '%Y-%m-%dT%H:%M:%S') AS occ_text
    FROM fct
    WHERE occurred_at BETWEEN :as_of - INTERVAL 90 DAY AND :as_of + INTERVAL 1 DAY
),
l AS (SELECT CAST(MAX(occurred_at) AS DATE) AS last FROM r)
SELECT CAST(29 - date_diff('day', CAST(substr(occ_text, 1, 10) AS DATE), l.last) AS INTEGER) AS frame,
       CAST(substr(occ_text, 1, 10) AS DATE) AS frame_date,
       incident_key, jurisdiction, offense_category, severity_weight, offense_raw, occ_text AS occurred_at,
       block_address, area_name, city, case_number,
       CAST(round(CAST(latitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS latitude,
       CAST(round(CAST(longitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS longitude
FROM r, l
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND CAST(substr(occ_text, 1, 10) AS DATE) BETWEEN l.last - 29 AND l.last
