WITH runs AS (
    SELECT *, age + row_number() OVER (PARTITION BY listing, details ORDER BY snapshot_date) AS run
    FROM listings
),
versions AS (
    SELECT listing, min(snapshot_date) AS valid_from,
        last(next_date ORDER BY snapshot_date) AS valid_to
    FROM runs
    GROUP BY listing, details, run
)
SELECT f.record_id, f.lastname, f.firstname, f.midname, f.busname, f.dob, f.excltype, f.excldate,
    f.npi, f.address,
    row_number() OVER (PARTITION BY v.listing ORDER BY valid_from)::INT AS version_no,
    valid_from, valid_to,
    CASE WHEN n.record_id IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed'
    END AS ended_by
FROM versions v
JOIN listings f ON f.listing = v.listing AND f.snapshot_date = valid_from
LEFT JOIN listings n ON n.listing = v.listing AND n.snapshot_date = valid_to
