-- Period cards over the one-year period: per-jurisdiction counts, shares and rates, and the total row.
WITH t AS (
    SELECT CAST(occurred_at AS DATE) AS date, jurisdiction, COUNT(*) AS count
    FROM fct
    WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2016-01-01' AND CAST(:as_of AS DATE)
    GROUP BY ALL
),
e AS (SELECT MIN(date) AS mn, MAX(date) AS mx FROM t),
p AS (SELECT greatest(CAST(make_date(year(mx) - 1, month(mx), 1) + CAST(day(mx) - 1 AS INTEGER) AS DATE), mn) AS pf, mx AS pt FROM e),
jurs AS (SELECT DISTINCT t.jurisdiction, CAST(j.population AS DOUBLE) AS pop FROM t LEFT JOIN jurisdictions j USING (jurisdiction)),
per AS (
    SELECT j.jurisdiction, j.pop,
           CAST(COALESCE((SELECT SUM(count) FROM t, p WHERE t.jurisdiction = j.jurisdiction
                          AND t.date BETWEEN p.pf AND p.pt), 0) AS BIGINT) AS count
    FROM jurs j
),
tot AS (
    SELECT SUM(count) AS total, (SELECT SUM(pop) FROM jurs) AS spop,
           greatest((SELECT date_diff('day', pf, pt) + 1 FROM p), 1) AS days
    FROM per
)
SELECT jurisdiction, count, CASE WHEN total <> 0 THEN count / total * 100 END AS share_pct,
       CASE WHEN COALESCE(pop, 0) = 0 THEN 0.0 ELSE count / pop * 100000 END AS rate,
       CAST(NULL AS DOUBLE) AS daily_avg, CAST(NULL AS DOUBLE) AS daily_avg_rate
FROM per, tot
UNION ALL
SELECT NULL, CAST(total AS BIGINT), NULL,
       CASE WHEN COALESCE(spop, 0) = 0 THEN 0.0 ELSE total / spop * 100000 END,
       total / days,
       CASE WHEN COALESCE(spop, 0) = 0 THEN 0.0 ELSE (total / days) / spop * 100000 END
FROM tot
