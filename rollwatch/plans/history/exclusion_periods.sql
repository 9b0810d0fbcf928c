WITH spans AS (
    SELECT npi, excldate_day AS first_day, coalesce(reindate_day, next_date, 'infinity') AS end_day
    FROM listings
    QUALIFY age = min(age) OVER (PARTITION BY listing)
        AND usable_npi IS NOT NULL AND first_day < end_day
),
openings AS (
    SELECT DISTINCT npi, first_day AS period_start
    FROM spans s
    WHERE NOT EXISTS (SELECT 1 FROM spans e
                      WHERE e.npi = s.npi AND e.first_day < s.first_day AND e.end_day >= s.first_day)
)
SELECT s.npi, period_start, nullif(max(end_day), 'infinity') AS period_end, count(*) AS listing_count
FROM spans s ASOF JOIN openings o ON s.npi = o.npi AND first_day >= period_start
GROUP BY ALL
