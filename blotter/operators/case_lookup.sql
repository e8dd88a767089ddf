-- Geocoded recent incidents whose normalized case number contains the normalized query.
SELECT incident_key, jurisdiction, offense_category, severity_weight, offense_raw,
       strftime(occurred_at, '%Y-%m-%dT%H:%M:%S') AS occurred_at, block_address, area_name, city, case_number,
       CAST(round(CAST(latitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS latitude,
       CAST(round(CAST(longitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS longitude
FROM fct
WHERE occurred_at BETWEEN :as_of - INTERVAL 90 DAY AND :as_of + INTERVAL 1 DAY
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND regexp_replace(upper(:query), '[#\-\s]', '', 'g') <> ''
  AND contains(regexp_replace(upper(case_number), '[#\-\s]', '', 'g'), regexp_replace(upper(:query), '[#\-\s]', '', 'g'))
