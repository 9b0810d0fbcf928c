WITH exclusions AS (
    SELECT party, excldate_day, min(excltype) AS excltype,
        excldate_day - lag(excldate_day) OVER (PARTITION BY party ORDER BY excldate_day) AS gap
    FROM snapshot_rows
    WHERE party IS NOT NULL AND excldate_day IS NOT NULL
    GROUP BY party, excldate_day
)
SELECT party[1] AS lastname, party[2] AS firstname, party[3] AS busname, party[4] AS dob,
    count(*) AS exclusion_count, min(excldate_day) AS first_excldate,
    max(excldate_day) AS last_excldate, min(gap)::INT AS shortest_gap_days,
    list(excltype ORDER BY excldate_day) AS excltypes
FROM exclusions
GROUP BY party
HAVING count(*) > 1
