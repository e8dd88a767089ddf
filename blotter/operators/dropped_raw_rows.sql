-- Raw rows dropped for lacking a usable source id, per feed and reason.
WITH ids AS (
    SELECT 'moco' AS jurisdiction, incident_id AS sid FROM moco_raw
    UNION ALL SELECT 'dc', CCN FROM dc_raw
    UNION ALL SELECT 'pgc', COALESCE(incident_case_id, id) FROM pgc_raw
    UNION ALL SELECT 'fairfax', trim(IncidentNumber, ' ' || chr(160)) FROM fairfax_raw
    UNION ALL SELECT 'pwc', COALESCE(trim(CaseNo, ' ' || chr(160)), InstanceID) FROM pwc_raw
)
SELECT jurisdiction, CASE WHEN sid IS NULL THEN 'null_id' ELSE 'blank_id' END AS reason, COUNT(*) AS dropped
FROM ids
WHERE sid IS NULL OR (sid = '' AND jurisdiction IN ('fairfax', 'pwc'))
GROUP BY ALL
