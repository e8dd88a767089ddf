-- One row per record of Socrata pages (moco, pgc) with status 200 whose body is a JSON array;
-- the record's fields as text, numbers as their JSON text, JSON null as a NULL value.
WITH pages AS (
    SELECT page_id, source, body
    FROM api_pages
    WHERE source IN ('moco', 'pgc') AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
records AS (
    SELECT page_id, source, json_extract(body, '$[*]') AS elems FROM pages
),
flat AS (
    SELECT page_id, source, CAST(i - 1 AS INTEGER) AS position, elems[i] AS rec
    FROM records, range(1, len(elems) + 1) r(i)
)
SELECT page_id, position, source,
       map_from_entries(list_transform(json_keys(rec),
           lambda k: {'key': k, 'value': json_extract_string(rec, '$."' || k || '"')})) AS fields
FROM flat
