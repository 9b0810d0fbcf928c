SELECT lastname, firstname, midname, busname, dob, excltype, excldate, record_id, npi, address,
    reindate, min(snapshot_date) OVER same AS first_seen, snapshot_date AS last_seen,
    count(*) OVER same AS snapshot_count, age = 0 AS is_listed
FROM listings
WINDOW same AS (PARTITION BY listing)
QUALIFY snapshot_date = max(snapshot_date) OVER same
