-- Legend counts for all seven categories and the bounding box of the incidents shown on the map.
WITH shown AS (
    SELECT offense_category,
           CAST(round(CAST(latitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS lat,
           CAST(round(CAST(longitude AS DECIMAL(18, 10)), 6) AS DOUBLE) AS lng
    FROM fct
    WHERE occurred_at BETWEEN :as_of - INTERVAL 90 DAY AND :as_of + INTERVAL 1 DAY
      AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND severity_weight >= :min_severity
      AND date_trunc('second', occurred_at) >= :as_of - to_days(CAST(:range_days AS INTEGER))
),
cats AS (SELECT * FROM (VALUES ('homicide'), ('violent'), ('sexual'), ('property'), ('vehicle'), ('disorder'),
                                ('other')) v(offense_category)),
box AS (SELECT COUNT(*) AS total, MIN(lat) AS min_lat, MAX(lat) AS max_lat, MIN(lng) AS min_lng, MAX(lng) AS max_lng
        FROM shown)
SELECT c.offense_category, (SELECT COUNT(*) FROM shown s WHERE s.offense_category = c.offense_category) AS count,
       box.total, box.min_lat, box.max_lat, box.min_lng, box.max_lng
FROM cats c, box
