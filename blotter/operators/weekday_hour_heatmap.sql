-- Counts by weekday (0 = Sunday), hour, jurisdiction and category since as_of - 90 days.
SELECT CAST(dayofweek(occurred_at) AS INTEGER) AS weekday, CAST(hour(occurred_at) AS INTEGER) AS hour,
       jurisdiction, offense_category, COUNT(*) AS count
FROM fct
WHERE occurred_at >= :as_of - INTERVAL 90 DAY
GROUP BY ALL
