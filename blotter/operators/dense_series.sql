-- Every week of the one-year period for every jurisdiction with trend rows, zero-filled.
WITH t AS (
    SELECT CAST(occurred_at AS DATE) AS date, jurisdiction, COUNT(*) AS count
    FROM fct
    WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2016-01-01' AND CAST(:as_of AS DATE)
    GROUP BY ALL
),
e AS (SELECT MIN(date) AS mn, MAX(date) AS mx FROM t),
p AS (SELECT greatest(CAST(make_date(year(mx) - 1, month(mx), 1) + CAST(day(mx) - 1 AS INTEGER) AS DATE), mn) AS pf, mx AS pt FROM e),
buckets AS (
    SELECT strftime(w, '%Y-%m-%d') AS bucket
    FROM p, unnest(generate_series(CAST(date_trunc('week', pf) AS TIMESTAMP), CAST(pt AS TIMESTAMP), INTERVAL 7 DAY)) AS g(w)
),
jurs AS (SELECT DISTINCT jurisdiction FROM t),
sums AS (
    SELECT strftime(date_trunc('week', t.date), '%Y-%m-%d') AS bucket, t.jurisdiction, SUM(t.count) AS count
    FROM t, p WHERE t.date BETWEEN p.pf AND p.pt GROUP BY ALL
)
SELECT b.bucket, j.jurisdiction, CAST(COALESCE(s.count, 0) AS BIGINT) AS count
FROM buckets b CROSS JOIN jurs j
LEFT JOIN sums s ON s.bucket = b.bucket AND s.jurisdiction = j.jurisdiction
