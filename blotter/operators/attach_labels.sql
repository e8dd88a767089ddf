-- Display labels for category and jurisdiction, falling back to the code, then 'Unknown'.
SELECT f.incident_key,
       CASE f.offense_category
            WHEN 'homicide' THEN 'Homicide / Fatal Violence'
            WHEN 'violent' THEN 'Violent Crime'
            WHEN 'sexual' THEN 'Sexual Offenses'
            WHEN 'property' THEN 'Property Crime'
            WHEN 'vehicle' THEN 'Vehicle-Related Crime'
            WHEN 'disorder' THEN 'Drug / Alcohol / Disorder'
            WHEN 'other' THEN 'Other / Unknown'
            ELSE COALESCE(NULLIF(f.offense_category, ''), 'Unknown') END AS category_label,
       COALESCE(NULLIF(j.label, ''), NULLIF(f.jurisdiction, ''), 'Unknown') AS jurisdiction_label
FROM fct f LEFT JOIN jurisdictions j ON j.jurisdiction = f.jurisdiction
