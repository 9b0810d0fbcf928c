SELECT feed_prefix, CASE WHEN snapshot_date IS NOT NULL THEN entry_name END AS entry_name,
    snapshot_date,
    CASE WHEN bool_or(snapshot_date IS NULL) OVER (PARTITION BY feed_prefix) THEN 'bad_name'
         WHEN size_bytes = 0 THEN 'empty'
         ELSE 'ok'
    END AS status,
    (max(snapshot_date) OVER () - snapshot_date)::INT AS days_behind
FROM entries e
QUALIFY row_number() OVER (
    PARTITION BY feed_prefix ORDER BY snapshot_date DESC NULLS LAST, e.entry_name DESC) = 1
