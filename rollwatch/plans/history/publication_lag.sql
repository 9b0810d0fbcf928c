WITH lags AS (
    SELECT excltype, (min(snapshot_date) - excldate_day)::INT AS days
    FROM snapshot_rows
    WHERE excldate_day IS NOT NULL
    GROUP BY listing, excltype, excldate_day
    HAVING min(snapshot_date) > (SELECT min(snapshot_date) FROM snapshots)
)
SELECT excltype, count(*) AS listing_count, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM lags
GROUP BY excltype
