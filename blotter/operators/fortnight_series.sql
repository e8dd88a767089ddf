-- Daily totals for the fourteen days ending on the brief's day, with mean and peak.
WITH d AS (SELECT MAX(CAST(occurred_at AS DATE)) AS day FROM fct WHERE occurred_at <= :as_of),
t AS (SELECT CAST(occurred_at AS DATE) AS date, COUNT(*) AS count FROM fct WHERE occurred_at IS NOT NULL GROUP BY 1),
r AS (SELECT t.date, t.count, d.day FROM t, d WHERE t.date BETWEEN d.day - 13 AND d.day),
st AS (
    SELECT AVG(count) AS mean, COUNT(*) AS n,
           MAX(count) FILTER (WHERE date = day) AS last,
           (SELECT date FROM r ORDER BY count DESC, date LIMIT 1) AS peak,
           MAX(day) AS day
    FROM r
)
SELECT r.date, r.count, st.mean,
       CASE WHEN st.last > 1.1 * st.mean THEN 'above' WHEN st.last < 0.9 * st.mean THEN 'below' ELSE 'near' END
           AS last_vs_mean,
       CASE WHEN st.n >= 7 AND st.peak <> st.day THEN st.peak END AS peak_date
FROM r, st
