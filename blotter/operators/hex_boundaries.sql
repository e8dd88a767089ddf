-- Six corner points, to 5 decimals, of every cell occupied in the 7- or 30-day window.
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
occupied AS (SELECT DISTINCT hex_q, hex_r FROM cells WHERE age <= 30)
SELECT hex_q, hex_r,
       [{'lat': round_even((1.5 * 0.534 * hex_r + sin(radians(i * 60 - 30)) * 0.534) / 110.574 + 38.95, 5),
         'lng': round_even(((0.534 * sqrt(3)) * (hex_q + hex_r / 2) + cos(radians(i * 60 - 30)) * 0.534)
                           / (111.320 * cos(radians(38.95))) - 77.05, 5)}
        FOR i IN range(6)] AS vertices
FROM occupied
