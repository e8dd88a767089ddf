-- Week by jurisdiction rates per 100,000 over the one-year period, with a combined total column.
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
jurs AS (SELECT DISTINCT t.jurisdiction, CAST(j.population AS DOUBLE) AS pop FROM t LEFT JOIN jurisdictions j USING (jurisdiction)),
sums AS (
    SELECT strftime(date_trunc('week', t.date), '%Y-%m-%d') AS bucket, t.jurisdiction, SUM(t.count) AS count
    FROM t, p WHERE t.date BETWEEN p.pf AND p.pt GROUP BY ALL
),
dense AS (
    SELECT b.bucket, j.jurisdiction, j.pop, COALESCE(s.count, 0) AS count,
           CASE WHEN COALESCE(j.pop, 0) = 0 THEN 0.0 ELSE COALESCE(s.count, 0) / j.pop * 100000 END AS rate
    FROM buckets b CROSS JOIN jurs j LEFT JOIN sums s ON s.bucket = b.bucket AND s.jurisdiction = j.jurisdiction
)
SELECT bucket,
       MAX(rate) FILTER (WHERE jurisdiction = 'moco') AS moco,
       MAX(rate) FILTER (WHERE jurisdiction = 'dc') AS dc,
       MAX(rate) FILTER (WHERE jurisdiction = 'pgc') AS pgc,
       MAX(rate) FILTER (WHERE jurisdiction = 'fairfax') AS fairfax,
       MAX(rate) FILTER (WHERE jurisdiction = 'pwc') AS pwc,
       CASE WHEN COALESCE((SELECT SUM(pop) FROM jurs), 0) = 0 THEN 0.0
            ELSE SUM(count) / (SELECT SUM(pop) FROM jurs) * 100000 END AS total
FROM dense GROUP BY bucket
