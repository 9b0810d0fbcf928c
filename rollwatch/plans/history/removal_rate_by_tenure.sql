WITH observations AS (
    SELECT excltype, ((snapshot_date - excldate_day) // 365)::INT AS years_served,
        age = min(age) OVER (PARTITION BY listing) AS is_removal
    FROM listings
    QUALIFY age > 0 AND excldate_day <= snapshot_date
)
SELECT excltype, years_served, count(*) AS observation_count,
    count(*) FILTER (is_removal) AS removal_count, removal_count / observation_count AS removal_rate
FROM observations
GROUP BY excltype, years_served
