WITH judged AS (
    SELECT l.snapshot_date, l.previous_date,
        CASE WHEN l.snapshot_date = min(l.snapshot_date) OVER (PARTITION BY l.listing) THEN 'new'
             WHEN p.record_id IS NULL THEN 'returned'
             WHEN p.details <> l.details THEN 'changed'
             ELSE 'unchanged'
        END AS kind
    FROM listings l
    LEFT JOIN listings p ON p.listing = l.listing AND p.snapshot_date = l.previous_date
)
SELECT snapshot_date, count(*) AS listing_count,
    count(*) FILTER (kind = 'new') AS new_count,
    count(*) FILTER (kind = 'returned') AS returned_count,
    count(*) FILTER (kind = 'changed') AS changed_count,
    count(*) FILTER (kind = 'unchanged') AS unchanged_count,
    lag(count(*), 1, 0) OVER (ORDER BY snapshot_date) - changed_count - unchanged_count
        AS removed_count
FROM judged
GROUP BY snapshot_date
