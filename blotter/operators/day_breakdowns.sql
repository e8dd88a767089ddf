-- Each day's counts by jurisdiction and by category, ranked largest first.
WITH x AS (
    SELECT CAST(occurred_at AS DATE) AS day, 'jurisdiction' AS kind, jurisdiction AS name, COUNT(*) AS count
    FROM fct WHERE occurred_at IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT CAST(occurred_at AS DATE), 'category', offense_category, COUNT(*)
    FROM fct WHERE occurred_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT day, kind, name, count,
       CAST(row_number() OVER (PARTITION BY day, kind ORDER BY count DESC, name) AS INTEGER) AS rank
FROM x
