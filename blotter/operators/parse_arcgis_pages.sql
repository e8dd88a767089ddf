-- One row per feature of good ArcGIS pages (dc, fairfax, pwc) and one error row per bad page.
-- fairfax and pwc keep only their raw columns, with latitude and longitude from the geometry.
WITH pages AS (
    SELECT page_id, source, body,
           http_status <> 200 OR NOT (json_valid(body) AND json_type(body) IN ('OBJECT', 'ARRAY'))
           OR (json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error')) AS bad
    FROM api_pages
    WHERE source IN ('dc', 'fairfax', 'pwc')
),
feats AS (
    SELECT page_id, source, COALESCE(json_extract(body, '$.features[*]'), []) AS fs FROM pages WHERE NOT bad
),
flat AS (
    SELECT page_id, source, CAST(i - 1 AS INTEGER) AS position, fs[i] AS f
    FROM feats, range(1, len(fs) + 1) r(i)
),
allowed AS (
    SELECT * FROM (VALUES
        ('fairfax', ['UniqueID', 'DateReported', 'ReportDate', 'BeginDate', 'IBRCode', 'IBRDescription',
                     'IncidentNumber', 'ViolationCodeReference_Descript', 'EventDescription', 'Category',
                     'Station', 'PatrolArea', 'DISTRICT']),
        ('pwc', ['InstanceID', 'CaseNo', 'OccurredOn', 'OccurredBetween', 'BlockAddress', 'City', 'State',
                 'ZipCode', 'IBRCode', 'CrimeCategory'])) v(source, cols)
),
attrs AS (
    SELECT flat.page_id, flat.source, flat.position, flat.f, allowed.cols,
           COALESCE(json_keys(json_extract(flat.f, '$.attributes')), []) AS keys
    FROM flat LEFT JOIN allowed USING (source)
)
SELECT page_id, position, source, FALSE AS error,
       CASE WHEN cols IS NULL THEN
                map_from_entries(list_transform(keys,
                    lambda k: {'key': k, 'value': json_extract_string(f, '$.attributes."' || k || '"')}))
            ELSE
                map_from_entries(list_concat(
                    list_transform(list_filter(keys, lambda k: list_contains(cols, k)),
                        lambda k: {'key': k, 'value': json_extract_string(f, '$.attributes."' || k || '"')}),
                    [{'key': 'latitude', 'value': json_extract_string(f, '$.geometry.y')},
                     {'key': 'longitude', 'value': json_extract_string(f, '$.geometry.x')}]))
       END AS fields
FROM attrs
UNION ALL
SELECT page_id, CAST(NULL AS INTEGER), source, TRUE, CAST(NULL AS MAP(VARCHAR, VARCHAR)) FROM pages WHERE bad
