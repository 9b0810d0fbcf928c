WITH numbered AS (
    SELECT *, count(DISTINCT party) OVER (PARTITION BY npi, snapshot_date) AS parties_at_once
    FROM snapshot_rows
    WHERE party IS NOT NULL AND usable_npi IS NOT NULL
)
SELECT npi, count(DISTINCT party) AS party_count, count(*) AS row_count,
    count(DISTINCT nullif(party[4], '')) AS birth_date_count,
    min(snapshot_date) FILTER (parties_at_once > 1) AS first_conflict
FROM numbered
GROUP BY npi
HAVING party_count > 1
