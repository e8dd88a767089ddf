-- The 7 x 4 weekday and daypart grid over the last 90 days, with intensity relative to the largest cell.
WITH h AS (
    SELECT CAST(dayofweek(occurred_at) AS INTEGER) AS weekday,
           CASE WHEN hour(occurred_at) BETWEEN 6 AND 11 THEN 'Morning'
                WHEN hour(occurred_at) BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN hour(occurred_at) BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS daypart
    FROM fct WHERE occurred_at >= :as_of - INTERVAL 90 DAY
),
cells AS (
    SELECT w AS weekday, d AS daypart
    FROM range(7) r(w), (VALUES ('Morning'), ('Afternoon'), ('Evening'), ('Night')) v(d)
),
g AS (
    SELECT CAST(c.weekday AS INTEGER) AS weekday, c.daypart, CAST(COUNT(h.weekday) AS BIGINT) AS count
    FROM cells c LEFT JOIN h ON h.weekday = c.weekday AND h.daypart = c.daypart
    GROUP BY ALL
)
SELECT weekday, daypart, count, count / greatest(MAX(count) OVER (), 1) AS intensity FROM g
