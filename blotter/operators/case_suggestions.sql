-- needs: recent_incidents, incident_titles, attach_labels
-- Up to eight case numbers containing the normalized :query, in export order.
WITH q AS (SELECT regexp_replace(upper(:query), '[#\-\s]', '', 'g') AS q),
m AS (
    SELECT r.position, r.incident_key, r.case_number, t.title, l.jurisdiction_label
    FROM recent_incidents r
    JOIN incident_titles t USING (incident_key)
    JOIN attach_labels l USING (incident_key), q
    WHERE length(q.q) >= 3 AND contains(regexp_replace(upper(r.case_number), '[#\-\s]', '', 'g'), q.q)
    ORDER BY r.position
    LIMIT 8
)
SELECT CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS rank, incident_key, case_number,
       '#' || case_number AS label, title || ' · ' || jurisdiction_label AS hint
FROM m
