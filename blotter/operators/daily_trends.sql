-- Counts per date, jurisdiction and category from 2016-01-01 through the as_of date.
SELECT CAST(occurred_at AS DATE) AS date, jurisdiction, offense_category, COUNT(*) AS count
FROM fct
WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2016-01-01' AND CAST(:as_of AS DATE)
GROUP BY ALL
