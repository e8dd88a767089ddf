-- dc's yearly incident layers from the year of :since through the year of as_of; highest layer_id wins.
WITH y AS (
    SELECT CAST(NULLIF(regexp_extract(lower(layer_name), 'crime incidents\s*(-|in)?\s*([0-9]{4})', 2), '') AS INTEGER) AS year,
           layer_id
    FROM layer_catalog
)
SELECT year, MAX(layer_id) AS layer_id
FROM y
WHERE year BETWEEN year(CAST(:since AS TIMESTAMP)) AND year(:as_of)
GROUP BY year
