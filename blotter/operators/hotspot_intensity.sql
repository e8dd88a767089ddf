-- Hotspot shading: (count / busiest count of the window) ^ 0.6.
WITH h AS (
    SELECT "window", hex_q, hex_r, COUNT(*) AS count
    FROM (
        SELECT offense_category,
               date_diff('day', CAST(occurred_at AS DATE), CAST(:as_of AS DATE)) AS age,
               (latitude - 38.95) * 110.574 AS y,
               (longitude + 77.05) * 111.320 * cos(radians(38.95)) AS x
        FROM fct
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          AND occurred_at BETWEEN :as_of - INTERVAL 30 DAY AND :as_of + INTERVAL 1 DAY
    ) p,
    LATERAL (SELECT (sqrt(3) / 3 * x - y / 3) / 0.534 AS q, (2.0 / 3 * y) / 0.534 AS r) a,
    LATERAL (SELECT round_even(q, 0) AS rx, round_even(-q - r, 0) AS ry, round_even(r, 0) AS rz) c,
    LATERAL (SELECT abs(rx - q) AS dx, abs(ry - (-q - r)) AS dy, abs(rz - r) AS dz) d,
    LATERAL (SELECT CAST(CASE WHEN dx > dy AND dx > dz THEN -ry - rz ELSE rx END AS BIGINT) AS hex_q,
                    CAST(CASE WHEN dx > dy AND dx > dz THEN rz WHEN dy > dz THEN rz ELSE -rx - ry END AS BIGINT) AS hex_r) e,
    (SELECT 7 AS "window" UNION ALL SELECT 30) w
    WHERE age <= "window"
    GROUP BY ALL
)
SELECT "window", hex_q, hex_r, count, pow(count / MAX(count) OVER (PARTITION BY "window"), 0.6) AS intensity
FROM h
