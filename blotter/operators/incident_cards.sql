-- needs: recent_incidents, incident_titles, attach_labels
-- Recent incidents with their plain-English title and display labels.
SELECT r.*, t.title, l.category_label, l.jurisdiction_label
FROM recent_incidents r
JOIN incident_titles t USING (incident_key)
JOIN attach_labels l USING (incident_key)
