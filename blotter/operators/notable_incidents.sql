-- The six most serious incidents of each day: severity, then time, both descending.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(occurred_at AS DATE)
                                 ORDER BY severity_weight DESC, occurred_at DESC, incident_key) AS rn
    FROM fct WHERE occurred_at IS NOT NULL
)
SELECT CAST(occurred_at AS DATE) AS day, CAST(rn AS INTEGER) AS rank, incident_key, jurisdiction, offense_category,
       offense_raw, method, block_address, area_name, strftime(occurred_at, '%Y-%m-%dT%H:%M:%S') AS occurred_at,
       severity_weight
FROM r WHERE rn <= 6
