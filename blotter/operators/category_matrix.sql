-- Category by jurisdiction counts over the one-year period, non-empty categories ranked by total.
WITH t AS (
    SELECT CAST(occurred_at AS DATE) AS date, jurisdiction, offense_category, COUNT(*) AS count
    FROM fct
    WHERE CAST(occurred_at AS DATE) BETWEEN DATE '2016-01-01' AND CAST(:as_of AS DATE)
    GROUP BY ALL
),
e AS (SELECT MIN(date) AS mn, MAX(date) AS mx FROM t),
p AS (SELECT greatest(CAST(make_date(year(mx) - 1, month(mx), 1) + CAST(day(mx) - 1 AS INTEGER) AS DATE), mn) AS pf, mx AS pt FROM e),
m AS (
    SELECT offense_category,
           CAST(COALESCE(SUM(count) FILTER (WHERE jurisdiction = 'moco'), 0) AS BIGINT) AS moco,
           CAST(COALESCE(SUM(count) FILTER (WHERE jurisdiction = 'dc'), 0) AS BIGINT) AS dc,
           CAST(COALESCE(SUM(count) FILTER (WHERE jurisdiction = 'pgc'), 0) AS BIGINT) AS pgc,
           CAST(COALESCE(SUM(count) FILTER (WHERE jurisdiction = 'fairfax'), 0) AS BIGINT) AS fairfax,
           CAST(COALESCE(SUM(count) FILTER (WHERE jurisdiction = 'pwc'), 0) AS BIGINT) AS pwc
    FROM t, p WHERE t.date BETWEEN p.pf AND p.pt GROUP BY offense_category
)
SELECT *, moco + dc + pgc + fairfax + pwc AS total,
       CAST(row_number() OVER (ORDER BY moco + dc + pgc + fairfax + pwc DESC,
            list_position(['homicide', 'violent', 'sexual', 'property', 'vehicle', 'disorder', 'other'], offense_category),
            offense_category) AS INTEGER) AS rank
FROM m
WHERE moco + dc + pgc + fairfax + pwc <> 0
