-- Headline KPIs in one row.
WITH s AS (
    SELECT
        COUNT(*) AS total_records,
        COUNT(*) FILTER (WHERE occurred_at >= :as_of - INTERVAL 24 HOUR) AS new_incidents_24h,
        COUNT(*) FILTER (WHERE occurred_at >= :as_of - INTERVAL 48 HOUR) AS new_incidents_48h,
        COUNT(*) FILTER (WHERE CAST(occurred_at AS DATE) = CAST(:as_of AS DATE)) AS today_count,
        COUNT(*) FILTER (WHERE occurred_at >= :as_of - INTERVAL 7 DAY) AS last_7d_count,
        COUNT(*) FILTER (WHERE occurred_at >= :as_of - INTERVAL 14 DAY AND occurred_at < :as_of - INTERVAL 7 DAY) AS prev_7d_count,
        round_even(CAST(COUNT(*) FILTER (WHERE latitude IS NULL) AS DOUBLE) * 100 / greatest(COUNT(*), 1), 1) AS pct_missing_coords,
        MIN(CAST(occurred_at AS DATE)) AS data_start_date,
        list_sort(list_distinct(list(jurisdiction))) AS sources_active
    FROM fct
),
top AS (
    SELECT offense_category FROM fct WHERE occurred_at >= :as_of - INTERVAL 7 DAY
    GROUP BY 1 ORDER BY COUNT(*) DESC, offense_category DESC LIMIT 1
),
k AS (
    SELECT *, CASE WHEN prev_7d_count <> 0
                   THEN round_even(CAST(last_7d_count - prev_7d_count AS DOUBLE) / prev_7d_count * 100, 1) END AS pct_change_7d
    FROM s
)
SELECT total_records, new_incidents_24h, new_incidents_48h, today_count, last_7d_count, prev_7d_count,
       pct_change_7d,
       CASE WHEN pct_change_7d > 3 THEN 'up' WHEN pct_change_7d < -3 THEN 'down'
            WHEN pct_change_7d IS NOT NULL THEN 'level' END AS direction,
       (SELECT offense_category FROM top) AS top_category_7d,
       pct_missing_coords, data_start_date, sources_active
FROM k
