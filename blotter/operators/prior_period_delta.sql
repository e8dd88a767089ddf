-- Per category in the one-year period: current and prior-period counts and the percent change.
WITH t AS (
    SELECT CAST(occurred_at AS DATE) AS date, offense_category, COUNT(*) AS count
    FROM fct
    WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2016-01-01' AND CAST(:as_of AS DATE)
    GROUP BY ALL
),
e AS (SELECT MIN(date) AS mn, MAX(date) AS mx FROM t),
p AS (SELECT mn, greatest(CAST(make_date(year(mx) - 1, month(mx), 1) + CAST(day(mx) - 1 AS INTEGER) AS DATE), mn) AS pf, mx AS pt FROM e),
q AS (SELECT *, pf - CAST(date_diff('day', pf, pt) + 1 AS INTEGER) AS prior_from, pf - 1 AS prior_to FROM p),
c AS (
    SELECT offense_category,
           SUM(count) FILTER (WHERE t.date BETWEEN q.pf AND q.pt) AS current,
           SUM(count) FILTER (WHERE t.date BETWEEN q.prior_from AND q.prior_to) AS prior_raw,
           MAX(CASE WHEN q.prior_from < q.mn THEN 1 ELSE 0 END) AS early
    FROM t, q GROUP BY offense_category
)
SELECT offense_category, CAST(current AS BIGINT) AS current,
       CAST(CASE WHEN early = 1 THEN 0 ELSE COALESCE(prior_raw, 0) END AS BIGINT) AS prior,
       CASE WHEN early = 0 AND COALESCE(prior_raw, 0) <> 0 THEN (current - prior_raw) / prior_raw * 100 END AS pct_change
FROM c
WHERE COALESCE(current, 0) <> 0
