-- Count and most frequent category per hexagonal cell for the 7- and 30-day windows.
WITH p AS (
    SELECT offense_category,
           date_diff('day', CAST(occurred_at AS DATE), CAST(:as_of AS DATE)) AS age,
           (latitude - 38.95) * 110.574 AS y,
           (longitude + 77.05) * 111.320 * cos(radians(38.95)) AS x
    FROM fct
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND occurred_at BETWEEN :as_of - INTERVAL 30 DAY AND :as_of + INTERVAL 1 DAY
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
    SELECT offense_category, age,
           CAST(CASE WHEN dx > dy AND dx > dz THEN -ry - rz ELSE rx END AS BIGINT) AS hex_q,
           CAST(CASE WHEN dx > dy AND dx > dz THEN rz WHEN dy > dz THEN rz ELSE -rx - ry END AS BIGINT) AS hex_r
    FROM c
),
w AS (
    SELECT 7 AS "window", * FROM cells WHERE age <= 7
    UNION ALL
    SELECT 30 AS "window", * FROM cells WHERE age <= 30
),
per AS (
    SELECT "window", hex_q, hex_r, offense_category, COUNT(*) AS n FROM w GROUP BY ALL
)
SELECT "window", hex_q, hex_r, SUM(n) AS count, MAX(offense_category) FILTER (WHERE rk = 1) AS top_category
FROM (SELECT *, row_number() OVER (PARTITION BY "window", hex_q, hex_r ORDER BY n DESC, offense_category DESC) AS rk
      FROM per) x
GROUP BY "window", hex_q, hex_r
