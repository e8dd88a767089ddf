-- The latest occurred date at or before as_of, its total and the previous day's total.
WITH d AS (SELECT MAX(CAST(occurred_at AS DATE)) AS day FROM fct WHERE occurred_at <= :as_of)
SELECT day,
       (SELECT COUNT(*) FROM fct WHERE CAST(occurred_at AS DATE) = d.day) AS total,
       (SELECT COUNT(*) FROM fct WHERE CAST(occurred_at AS DATE) = d.day - 1) AS prev_day_total
FROM d
WHERE day IS NOT NULL
