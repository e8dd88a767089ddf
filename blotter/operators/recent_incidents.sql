-- The last 90 days of incidents (up to a day ahead), newest first, in the site's export shape.
SELECT CAST(row_number() OVER (ORDER BY occurred_at DESC, incident_key) AS INTEGER) AS position,
       incident_key, jurisdiction, offense_category, severity_weight, offense_raw,
       strftime(occurred_at, '%Y-%m-%dT%H:%M:%S') AS occurred_at, block_address, area_name, city, case_number,
       CAST(round(CAST(latitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS latitude,
       CAST(round(CAST(longitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS longitude
FROM fct
WHERE occurred_at BETWEEN :as_of - INTERVAL 90 DAY AND :as_of + INTERVAL 1 DAY
