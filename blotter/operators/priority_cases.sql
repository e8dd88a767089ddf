-- Severity x recency x cluster bonus of recent incidents; each one's cluster is counted row by row.
WITH p AS (
    SELECT incident_key, jurisdiction, offense_category, severity_weight, occurred_at, CAST(occurred_at AS DATE) AS d,
           (latitude - 38.95) * 110.574 AS y, (longitude + 77.05) * 111.320 * cos(radians(38.95)) AS x
    FROM fct
),
a AS (
    SELECT *, (sqrt(3) / 3 * x - y / 3) / 0.534 AS q, (2.0 / 3 * y) / 0.534 AS r FROM p
),
c AS (
    SELECT *, round_even(q, 0) AS rx, round_even(-q - r, 0) AS ry, round_even(r, 0) AS rz,
           abs(round_even(q, 0) - q) AS dx, abs(round_even(-q - r, 0) - (-q - r)) AS dy, abs(round_even(r, 0) - r) AS dz
    FROM a
),
cells AS (
    SELECT incident_key, jurisdiction, offense_category, severity_weight, occurred_at, d,
           CASE WHEN dx > dy AND dx > dz THEN -ry - rz ELSE rx END AS hex_q,
           CASE WHEN dx > dy AND dx > dz THEN rz WHEN dy > dz THEN rz ELSE -rx - ry END AS hex_r
    FROM c
),
sized AS (
    SELECT i.incident_key, i.jurisdiction, i.offense_category, i.severity_weight, i.occurred_at, i.d,
           greatest(count(o.incident_key), 1) AS cluster_size
    FROM cells i
    LEFT JOIN cells o ON o.offense_category = i.offense_category AND o.hex_q = i.hex_q AND o.hex_r = i.hex_r
                     AND o.d BETWEEN i.d - 7 AND i.d
    WHERE i.occurred_at BETWEEN :as_of - INTERVAL 90 DAY AND :as_of + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT incident_key, jurisdiction, offense_category, severity_weight, occurred_at, cluster_size,
       1 - greatest(date_diff('day', d, CAST(:as_of AS DATE)), 0) / 91 AS recency,
       severity_weight * (1 - greatest(date_diff('day', d, CAST(:as_of AS DATE)), 0) / 91) * (1 + log10(cluster_size)) AS score
FROM sized
