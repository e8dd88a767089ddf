-- Plain-English title per incident, plus the method where it says something.
WITH t AS (
    SELECT incident_key, method, upper(offense_raw) AS u, offense_raw,
        CASE WHEN offense_raw IS NULL OR offense_raw = '' THEN 'Unknown offense'
             ELSE COALESCE({OFFENSE_TITLE_RULES: upper(offense_raw)},
                           upper(substr(offense_raw, 1, 1)) || lower(substr(offense_raw, 2)))
        END AS base
    FROM fct
)
SELECT incident_key,
       CASE WHEN method IS NOT NULL AND method <> '' AND NOT contains(lower(method), 'other')
            THEN base || ' (' || lower(method) || ')' ELSE base END AS title
FROM t
