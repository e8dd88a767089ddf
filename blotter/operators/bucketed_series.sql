-- The one-year slice summed per jurisdiction into weeks keyed by their Monday.
WITH t AS (
    SELECT CAST(occurred_at AS DATE) AS date, jurisdiction, COUNT(*) AS count
    FROM fct
    WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2016-01-01' AND CAST(:as_of AS DATE)
    GROUP BY ALL
),
e AS (SELECT MIN(date) AS mn, MAX(date) AS mx FROM t),
p AS (SELECT greatest(CAST(make_date(year(mx) - 1, month(mx), 1) + CAST(day(mx) - 1 AS INTEGER) AS DATE), mn) AS pf, mx AS pt FROM e)
SELECT strftime(date_trunc('week', t.date), '%Y-%m-%d') AS bucket, t.jurisdiction, CAST(SUM(t.count) AS BIGINT) AS count
FROM t, p
WHERE t.date BETWEEN p.pf AND p.pt
GROUP BY ALL
