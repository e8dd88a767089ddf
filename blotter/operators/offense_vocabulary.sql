-- Every distinct offense label per jurisdiction with its classification and incident count.
SELECT jurisdiction, offense_raw, offense_category, severity_weight, COUNT(*) AS incidents
FROM fct
GROUP BY ALL
