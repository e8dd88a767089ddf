-- Daily incident count and severity sum per jurisdiction, area, category and date.
SELECT jurisdiction, area_name, offense_category, CAST(occurred_at AS DATE) AS occurred_date,
       COUNT(*) AS incident_count, CAST(SUM(severity_weight) AS BIGINT) AS severity_sum
FROM fct
WHERE occurred_at IS NOT NULL
GROUP BY ALL
