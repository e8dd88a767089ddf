-- Each day's category counts relative to the day's largest category.
WITH c AS (
    SELECT CAST(occurred_at AS DATE) AS day, offense_category, COUNT(*) AS count
    FROM fct WHERE occurred_at IS NOT NULL GROUP BY 1, 2
),
i AS (SELECT *, count / MAX(count) OVER (PARTITION BY day) AS intensity FROM c)
SELECT day, offense_category, count, intensity,
       CAST(greatest(6, round_even(intensity * 100, 0)) AS INTEGER) AS bar_pct
FROM i
