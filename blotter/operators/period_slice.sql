-- Trend rows within the one-year period ending on the series' last date (week grain).
WITH t AS (
    SELECT CAST(occurred_at AS DATE) AS date, jurisdiction, offense_category, COUNT(*) AS count
    FROM fct
    WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2016-01-01' AND CAST(:as_of AS DATE)
    GROUP BY ALL
),
e AS (SELECT MIN(date) AS mn, MAX(date) AS mx FROM t),
p AS (
    SELECT greatest(CAST(make_date(year(mx) - 1, month(mx), 1) + CAST(day(mx) - 1 AS INTEGER) AS DATE), mn) AS period_from,
           mx AS period_to, 'week' AS granularity
    FROM e
)
SELECT t.date, t.jurisdiction, t.offense_category, t.count, p.period_from, p.period_to, p.granularity
FROM t, p
WHERE t.date BETWEEN p.period_from AND p.period_to
