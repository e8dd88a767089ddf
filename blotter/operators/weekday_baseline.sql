-- Per date with rows: the mean total of the prior eight same weekdays that had rows, and the mood.
WITH t AS (
    SELECT CAST(occurred_at AS DATE) AS day, COUNT(*) AS total FROM fct WHERE occurred_at IS NOT NULL GROUP BY 1
),
b AS (
    SELECT t.day, t.total, AVG(p.total) AS trailing_avg
    FROM t LEFT JOIN t p
      ON p.day IN (t.day - 7, t.day - 14, t.day - 21, t.day - 28, t.day - 35, t.day - 42, t.day - 49, t.day - 56)
    GROUP BY t.day, t.total
)
SELECT day, total, trailing_avg, round_even(trailing_avg, 1) AS trailing_avg_rounded,
       CASE WHEN trailing_avg IS NULL THEN NULL
            WHEN total / trailing_avg > 1.15 THEN 'higher than typical'
            WHEN total / trailing_avg < 0.85 THEN 'quieter than typical'
            ELSE 'in the typical range' END AS mood
FROM b
