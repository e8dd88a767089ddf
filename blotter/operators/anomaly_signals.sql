-- Spikes and lulls per day and slice against the eight prior same weekdays (empty days count 0).
WITH s AS (
    SELECT CAST(occurred_at AS DATE) AS day, jurisdiction, offense_category, COUNT(*) AS n
    FROM fct WHERE occurred_at IS NOT NULL GROUP BY ALL
),
days AS (SELECT DISTINCT day FROM s),
prior AS (
    SELECT d.day, s.jurisdiction, s.offense_category, SUM(s.n) AS prior
    FROM days d JOIN s
      ON s.day IN (d.day - 7, d.day - 14, d.day - 21, d.day - 28, d.day - 35, d.day - 42, d.day - 49, d.day - 56)
    GROUP BY ALL
),
j AS (
    SELECT p.day, p.jurisdiction, p.offense_category, COALESCE(t.n, 0) AS count, p.prior / 8.0 AS baseline_raw
    FROM prior p LEFT JOIN s t
      ON t.day = p.day AND t.jurisdiction = p.jurisdiction AND t.offense_category = p.offense_category
),
sig AS (
    SELECT *, count / baseline_raw AS ratio_raw FROM j WHERE baseline_raw >= 3
)
SELECT day, jurisdiction, offense_category, count,
       round_even(baseline_raw, 1) AS baseline, round_even(ratio_raw, 2) AS ratio,
       CASE WHEN ratio_raw >= 1.5 THEN 'spike' ELSE 'lull' END AS direction,
       CAST(row_number() OVER (PARTITION BY day ORDER BY abs(round_even(ratio_raw, 2) - 1) DESC,
                               jurisdiction, offense_category) AS INTEGER) AS rank
FROM sig
WHERE ratio_raw >= 1.5 OR ratio_raw <= 0.5
