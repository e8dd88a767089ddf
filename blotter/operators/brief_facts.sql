-- Per day: top and runner-up category, homicides, pgc absence and geography.
WITH c AS (
    SELECT CAST(occurred_at AS DATE) AS day, offense_category, COUNT(*) AS count
    FROM fct WHERE occurred_at IS NOT NULL GROUP BY 1, 2
),
cr AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, offense_category) AS pos FROM c),
cs AS (
    SELECT day, SUM(count) AS total,
           MAX(offense_category) FILTER (WHERE pos = 1) AS top_category,
           MAX(count) FILTER (WHERE pos = 1) AS top_count,
           MAX(offense_category) FILTER (WHERE pos = 2) AS runner_up,
           MAX(count) FILTER (WHERE pos = 2) AS runner_up_count,
           COALESCE(SUM(count) FILTER (WHERE offense_category = 'homicide'), 0) AS homicides
    FROM cr GROUP BY day
),
j AS (
    SELECT CAST(occurred_at AS DATE) AS day, jurisdiction, COUNT(*) AS count
    FROM fct WHERE occurred_at IS NOT NULL GROUP BY 1, 2
),
js AS (
    SELECT day, COUNT(*) AS jurisdictions, MAX(count) AS jmax, MIN(count) AS jmin,
           COUNT(*) FILTER (WHERE jurisdiction = 'pgc') = 0 AS pgc_absent
    FROM j GROUP BY day
)
SELECT cs.day, CAST(total AS BIGINT) AS total, top_category, top_count, runner_up, runner_up_count,
       top_count / total * 100 AS top_share_pct, CAST(homicides AS BIGINT) AS homicides, pgc_absent,
       CAST(jurisdictions AS INTEGER) AS jurisdictions,
       CASE WHEN jurisdictions = 1 THEN 'single'
            WHEN jmax >= 2 * greatest(jmin, 1) THEN 'lopsided' ELSE 'even' END AS geography
FROM cs JOIN js USING (day)
