-- Runs of incidents of one category at one address, each at most gap_days after the one before.
WITH p AS (
    SELECT jurisdiction, trim(regexp_replace(upper(city), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS city,
           trim(regexp_replace(upper(block_address), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS address,
           offense_category, occurred_at, severity_weight
    FROM fct
    WHERE occurred_at <= :as_of
),
s AS (
    SELECT *, CASE WHEN epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER w) <= :gap_days * 86400000000 THEN 0
                   ELSE 1 END AS starts
    FROM p
    WHERE address <> ''
    WINDOW w AS (PARTITION BY jurisdiction, city, address, offense_category ORDER BY occurred_at)
),
n AS (
    -- Rows of equal time are peers, so they get the same number.
    SELECT *, sum(starts) OVER (PARTITION BY jurisdiction, city, address, offense_category ORDER BY occurred_at) AS series
    FROM s
)
SELECT jurisdiction, city, address, offense_category, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       count(*) AS incidents, CAST(sum(severity_weight) AS BIGINT) AS severity_sum
FROM n
GROUP BY jurisdiction, city, address, offense_category, series
HAVING count(*) > 1
