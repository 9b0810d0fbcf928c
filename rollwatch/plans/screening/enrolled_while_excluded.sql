WITH days AS (
    SELECT provider_id, p.npi,
        unnest(generate_series(
            greatest(enrolled_on, excldate_day), least(left_on, reindate_day - 1, snapshot_date),
            INTERVAL 1 DAY))::DATE AS day
    FROM providers p JOIN listed ON p.npi = usable_npi
    WHERE enrolled_on IS NOT NULL AND excldate_day IS NOT NULL
)
SELECT provider_id, npi, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS day_count
FROM days
GROUP BY ALL
