WITH shares AS (
    SELECT snapshot_date, next_date, column_name, value,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS share
    FROM snapshot_rows UNPIVOT (value FOR column_name IN (excltype, category, specialty, statecode))
    GROUP BY snapshot_date, next_date, column_name, value
),
compared AS (
    SELECT *
    FROM (SELECT snapshot_date, column_name, value, share AS new_share FROM shares)
    FULL JOIN (SELECT next_date AS snapshot_date, column_name, value, share AS old_share FROM shares)
        USING (snapshot_date, column_name, value)
)
SELECT snapshot_date, column_name, previous_date,
    sum(abs(coalesce(new_share, 0) - coalesce(old_share, 0))) / 2 AS distance,
    count(*) FILTER (old_share IS NULL) AS new_values,
    count(*) FILTER (new_share IS NULL) AS lost_values
FROM compared JOIN snapshots USING (snapshot_date)
WHERE previous_date IS NOT NULL
GROUP BY ALL
