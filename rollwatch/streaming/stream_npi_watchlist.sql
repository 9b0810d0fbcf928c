SELECT npi, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS row_count,
    min(excldate_day) AS first_excldate,
    last(excltype ORDER BY snapshot_date, record_id) AS latest_excltype
FROM records
WHERE snapshot_date IS NOT NULL AND usable_npi IS NOT NULL
GROUP BY npi
