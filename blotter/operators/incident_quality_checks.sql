-- Violations of the fact table's constraints and data tests, one row per check.
SELECT 'duplicate_key' AS "check", COUNT(*) - COUNT(DISTINCT incident_key) AS violations FROM fct
UNION ALL SELECT 'null_incident_key', COUNT(*) FILTER (WHERE incident_key IS NULL) FROM fct
UNION ALL SELECT 'null_jurisdiction', COUNT(*) FILTER (WHERE jurisdiction IS NULL) FROM fct
UNION ALL SELECT 'null_source_incident_id', COUNT(*) FILTER (WHERE source_incident_id IS NULL) FROM fct
UNION ALL SELECT 'null_offense_category', COUNT(*) FILTER (WHERE offense_category IS NULL) FROM fct
UNION ALL SELECT 'null_severity_weight', COUNT(*) FILTER (WHERE severity_weight IS NULL) FROM fct
UNION ALL SELECT 'null_loaded_at', COUNT(*) FILTER (WHERE loaded_at IS NULL) FROM fct
UNION ALL SELECT 'null_occurred_at', COUNT(*) FILTER (WHERE occurred_at IS NULL) FROM fct
UNION ALL SELECT 'bad_jurisdiction', COUNT(*) FILTER (WHERE jurisdiction NOT IN ('moco', 'dc', 'pgc', 'fairfax', 'pwc')) FROM fct
UNION ALL SELECT 'bad_category', COUNT(*) FILTER (WHERE offense_category NOT IN
    ('homicide', 'violent', 'sexual', 'property', 'vehicle', 'disorder', 'other')) FROM fct
UNION ALL SELECT 'bad_severity', COUNT(*) FILTER (WHERE severity_weight NOT BETWEEN 1 AND 10) FROM fct
UNION ALL SELECT 'coords_outside_box', COUNT(*) FILTER (WHERE (latitude IS NOT NULL AND latitude NOT BETWEEN :lat_min AND :lat_max)
    OR (longitude IS NOT NULL AND longitude NOT BETWEEN :lon_min AND :lon_max)) FROM fct
