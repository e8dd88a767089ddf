-- The first busiest and first quietest weekday/daypart cell, Monday first, Morning first.
WITH h AS (
    SELECT CAST(dayofweek(occurred_at) AS INTEGER) AS weekday,
           CASE WHEN hour(occurred_at) BETWEEN 6 AND 11 THEN 'Morning'
                WHEN hour(occurred_at) BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN hour(occurred_at) BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS daypart
    FROM fct WHERE occurred_at >= :as_of - INTERVAL 90 DAY
),
cells AS (
    SELECT w AS weekday, d AS daypart, p AS pos
    FROM range(7) r(w), (VALUES ('Morning', 1), ('Afternoon', 2), ('Evening', 3), ('Night', 4)) v(d, p)
),
g AS (
    SELECT CAST(c.weekday AS INTEGER) AS weekday, c.daypart, c.pos, CAST(COUNT(h.weekday) AS BIGINT) AS count
    FROM cells c LEFT JOIN h ON h.weekday = c.weekday AND h.daypart = c.daypart
    GROUP BY ALL
)
SELECT * FROM (
    (SELECT 'peak' AS kind, weekday, daypart, count FROM g WHERE (SELECT MAX(count) FROM g) > 0
     ORDER BY count DESC, (weekday + 6) % 7, pos LIMIT 1)
    UNION ALL
    (SELECT 'quiet' AS kind, weekday, daypart, count FROM g WHERE (SELECT MAX(count) FROM g) > 0
     ORDER BY count, (weekday + 6) % 7, pos LIMIT 1)
)
