-- needs: recent_incidents, incident_titles, attach_labels
-- Recent incidents of the last 90 days whose searchable text contains every term of :text.
WITH c AS (
    SELECT r.*, lower(concat_ws(' ', COALESCE(regexp_replace(t.title, ' \([a-z]+\)$', ''), ''), COALESCE(r.offense_raw, ''), COALESCE(r.block_address, ''),
                                COALESCE(r.area_name, ''), COALESCE(r.city, ''), COALESCE(r.case_number, ''),
                                COALESCE(l.category_label, ''), COALESCE(l.jurisdiction_label, ''))) AS hay
    FROM recent_incidents r
    JOIN incident_titles t USING (incident_key)
    JOIN attach_labels l USING (incident_key)
    WHERE CAST(r.occurred_at AS TIMESTAMP) >= :as_of - INTERVAL 90 DAY
)
SELECT incident_key, jurisdiction, offense_category, severity_weight, offense_raw, occurred_at, block_address,
       area_name, city, case_number, latitude, longitude
FROM c
WHERE list_bool_and(list_transform(string_split_regex(trim(lower(:text)), '\s+'),
                                   lambda x: x = '' OR contains(hay, x)))
